"""Bottom-k sketches of the shingles of a text, with built-in functions only.

A sketch is the sorted array of the ``k`` smallest distinct shingle hashes: a uniform sample of the
text's shingles, and all of them if there are fewer. Estimates are exact while the union of the
texts has fewer than ``k`` shingles; beyond that their standard error is about ``1 / sqrt(k)`` or
less. Sketches can be compared or merged only if they were made with the same parameters.

These are column functions, so they leave the rows and the other columns of a table alone. A null
text or sketch counts as an empty one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewait.llm.expressions import let, temp_column_name

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text.

    Words end at ASCII white space and keep their case. A text of fewer words than a shingle is one
    shingle, and a text without words has an empty sketch.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs at least two hashes, and a shingle at least one word"
        )

    def shingle_hashes(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        hashes = F.transform(
            starts, lambda start: F.xxhash64(F.slice(words, start, shingle_words))
        )
        return F.when(F.size(words) > 0, hashes)

    return _bottom_k(
        _coalesce_empty(let(F.array_remove(F.split(text, r"\s+"), ""), shingle_hashes)),
        k,
    )


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the shingles of both.

    Parts of a text give the sketch of the whole if they overlap by one word less than a shingle.
    """
    return _bottom_k(F.concat(_coalesce_empty(one), _coalesce_empty(other)), k)


def merge_sketches_by_key(
    parts: DataFrame, key: str, column: str = "sketch", k: int = SKETCH_SIZE
) -> DataFrame:
    """One merged sketch for each ``key``, null included, however many parts it has.

    Each task keeps only its ``k`` smallest hashes of a key before they are brought together.
    """
    value = temp_column_name()
    rank = temp_column_name()
    by_size = Window.partitionBy(key).orderBy(F.asc_nulls_last(value))
    return (
        parts.select(key, F.explode_outer(column).alias(value))
        .distinct()
        .withColumn(rank, F.row_number().over(by_size))
        .where(F.col(rank) <= k)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(value)).alias(column))
    )


def jaccard_similarity(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of all shingles of two texts that both have; 1 if neither has any."""

    def share(left: Column, right: Column) -> Column:
        sample = merge(left, right, k)
        return _size_ratio(
            F.array_intersect(sample, F.array_intersect(left, right)), sample, 1.0
        )

    return let(_sketch_pair(one, other), lambda pair: share(pair[0], pair[1]))


def containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has; 1 if there are none.

    Only hashes within the range of the whole's sketch can be judged. The result is null if the part
    is so much smaller that it has none there.
    """

    def share(inner: Column, outer: Column) -> Column:
        limit = F.coalesce(F.get(outer, k - 1), F.lit(2**63 - 1))
        judged = F.filter(inner, lambda value: value <= limit)
        estimate = _size_ratio(F.array_intersect(judged, outer), judged, None)
        return F.when(F.size(inner) == 0, 1.0).otherwise(estimate)

    return let(_sketch_pair(part, whole), lambda pair: share(pair[0], pair[1]))


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of different shingles, from how small the k-th smallest hash is."""

    def estimate(values: Column) -> Column:
        quantile = F.get(values, k - 1) / float(2**64) + 0.5
        return F.coalesce(F.try_divide(F.lit(k - 1), quantile), F.size(values))

    return let(_coalesce_empty(hashes), estimate)


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as a string of 16 hex digits per hash."""
    digits = F.transform(
        _coalesce_empty(hashes), lambda value: F.lpad(F.hex(value), 16, "0")
    )
    return F.array_join(digits, "")


def sketch_from_hex(text: Column) -> Column:
    """The inverse of :func:`to_text`."""
    numbers = F.regexp_extract_all(text, F.lit(".{16}"), 0)
    return _coalesce_empty(
        F.transform(numbers, lambda digits: F.conv(digits, 16, -10).cast("bigint"))
    )


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, k)


def _coalesce_empty(hashes: Column) -> Column:
    return F.coalesce(hashes, F.array().cast("array<bigint>"))


def _sketch_pair(one: Column, other: Column) -> Column:
    return F.array(_coalesce_empty(one), _coalesce_empty(other))


def _size_ratio(some: Column, every: Column, if_none: float | None) -> Column:
    return F.coalesce(F.try_divide(F.size(some), F.size(every)), F.lit(if_none))
