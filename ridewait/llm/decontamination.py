"""Detect documents that contain benchmark items, even when their passages are reordered."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.llm.bloom import BloomFilter, broadcast_filter
from ridewait.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    key_columns,
    text_or_empty,
    join_sparse_results,
)
from ridewait.llm.expressions import temp_column_name
from ridewait.llm.kernels.arrays import (
    list_array,
    sequence_indices,
    range_hashes,
    sliding_windows,
)
from ridewait.llm.kernels.text import code_points, find_words
from ridewait.llm.kernels.tiling import greedy_tiles
from ridewait.llm.tasks import Batches, map_batches, map_texts, build_result_batch
from ridewait.session import task_count
from ridewait.sources.scratch import Materializer, scratch_tables, stored

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Seeds that occur in the benchmark more often than this are treated as template boilerplate.
_TEMPLATE_FREQUENCY_THRESHOLD = 8
_TILES_SCHEMA = "array<struct<item_start: int, doc_start: int, length: int>>"
_TILE_ARROW_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_tokens: int | None = None,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``tiles`` reach ``min_coverage``.

    ``benchmark`` has an integer ``item_id`` and a ``text``. Tokens are words, ignoring case and the
    punctuation between them. Tiles are shared runs of at least ``min_match`` tokens, matched longest
    first so that no token is used twice; they may appear in any order. Their starts are zero-based
    token positions. ``coverage`` is the fraction of the item's tokens covered by tiles. If
    ``min_tokens`` is set, a pair also matches when its tiles cover that many tokens, regardless of
    item length.

    Items with fewer than ``min_match`` tokens, including null or empty ones, never match. Duplicate
    items count once, and items without an id are reported with a null id. See :mod:`.documents`
    for the document conventions.
    """
    return _compute_overlaps(docs, benchmark, min_match, min_coverage, min_tokens).drop(
        *KEY_COLUMNS
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_tokens: int | None = None,
) -> DataFrame:
    """Add a ``contaminated`` flag that is true for rows matched by :func:`find_benchmark_overlaps`.

    ``item_id``, ``coverage`` and ``tiles`` describe the item with the highest coverage, with ties
    broken by smallest id. For a clean document they are null, 0 and null.
    """
    sort_key = F.struct(-F.col("coverage"), "item_id", "tiles")
    top_overlaps = (
        _compute_overlaps(docs, benchmark, min_match, min_coverage, min_tokens)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.min_by(F.struct("item_id", "coverage", "tiles"), sort_key).alias(
                "overlap"
            )
        )
        .select(*KEY_COLUMNS, F.lit(True).alias("contaminated"), "overlap.*")
    )
    return join_sparse_results(docs, stored(top_overlaps)).fillna(
        {"contaminated": False, "coverage": 0.0}
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    min_tokens: int | None = None,
) -> DataFrame:
    """Drop the rows matched by :func:`find_benchmark_overlaps`, preserving all columns."""
    count_col = temp_column_name()
    overlaps = _compute_overlaps(docs, benchmark, min_match, min_coverage, min_tokens)
    overlap_counts = stored(
        overlaps.groupBy(*KEY_COLUMNS).agg(F.count("*").alias(count_col))
    )
    return (
        join_sparse_results(docs, overlap_counts)
        .where(F.col(count_col).isNull())
        .drop(count_col)
    )


def _compute_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int,
    min_coverage: float,
    min_tokens: int | None,
) -> DataFrame:
    """Find candidate pairs by shared seeds (n-grams of ``min_match`` tokens), then tile them.

    Every tile consists of shared seeds, so each document is reduced at read time to the tokens in
    seeds that might occur in the benchmark. The rest of its text is never shuffled.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    if min_tokens is not None and min_tokens < 1:
        raise ValueError("min_tokens must be positive")

    def meets_threshold(covered: Column) -> Column:
        meets_coverage = covered / F.col("size") >= min_coverage
        return (
            meets_coverage
            if min_tokens is None
            else meets_coverage | (covered >= min_tokens)
        )

    with scratch_tables(docs.sparkSession) as materialize:
        items = _tokenize_benchmark(benchmark, min_match, materialize)
        seeds = F.posexplode("seeds").alias("place", "seed")
        item_seeds = items.select("item", F.size("pattern").alias("size"), seeds)
        excerpts = materialize(
            map_texts(
                docs.select(
                    *key_columns(), F.col("doc_id").cast("bigint"), text_or_empty()
                ),
                partial(
                    _extract_excerpts,
                    known=broadcast_filter(item_seeds, "seed"),
                    width=min_match,
                ),
                f"{KEY_SCHEMA}, doc_id bigint, seeds array<bigint>, tokens array<bigint>, "
                "places array<int>",
            ).dropDuplicates(KEY_COLUMNS)
        )
        selective_seeds = materialize(
            _drop_template_seeds(item_seeds, min_match, meets_threshold)
        )
        # Each shared seed covers at most min_match of the item's tokens.
        max_covered = F.col("presumed") + F.col("count") * min_match
        candidates = (
            excerpts.select(
                *KEY_COLUMNS, F.explode(F.array_distinct("seeds")).alias("seed")
            )
            .join(selective_seeds, "seed")
            .groupBy(*KEY_COLUMNS, "item", "size", "presumed")
            .count()
            .where(meets_threshold(max_covered))
        )
        pairs = (
            candidates.join(items.drop("seeds"), "item")
            .repartition(task_count(docs.sparkSession), *KEY_COLUMNS)
            .join(excerpts, KEY_COLUMNS)
            .select(
                *KEY_COLUMNS, "doc_id", "item_id", "size", "pattern", "tokens", "places"
            )
        )
        tiled = map_batches(
            pairs,
            partial(_tile_batches, min_match=min_match),
            f"{KEY_SCHEMA}, doc_id bigint, item_id bigint, size int, coverage double, "
            f"tiles {_TILES_SCHEMA}",
        )
        covered = F.aggregate(
            "tiles", F.lit(0), lambda total, tile: total + tile["length"]
        )
        return stored(tiled.where(meets_threshold(covered)).drop("size"))


def _tokenize_benchmark(
    benchmark: DataFrame, width: int, materialize: Materializer
) -> DataFrame:
    """Compute a unique ``item`` key, token hashes (``pattern``) and ``seeds`` for each item."""
    distinct_items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty()
    ).distinct()

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = find_words(*code_points(batch["text"]))
        starts, offsets = sliding_windows(words.offsets, width)
        seeds = list_array(
            range_hashes(words.hashes, starts, starts + width).view("i8"), offsets
        )
        pattern = list_array(words.hashes.view(np.int64), words.offsets)
        return build_result_batch(batch, pattern=pattern, seeds=seeds)

    schema = "item_id bigint, item bigint, pattern array<bigint>, seeds array<bigint>"
    keyed_items = distinct_items.withColumn("item", F.xxhash64("item_id", "text"))
    return materialize(map_texts(keyed_items, tokenize, schema))


def _drop_template_seeds(
    item_seeds: DataFrame, width: int, meets_threshold: Callable[[Column], Column]
) -> DataFrame:
    """Drop high-frequency seeds and count their tokens as ``presumed`` matches.

    Joining on these seeds would pair every document containing a boilerplate phrase with every item
    containing it. They are dropped only for items where they cannot meet the threshold on their
    own, so every overlapping pair still shares a seed.
    """
    common_seeds = (
        item_seeds.groupBy("seed")
        .count()
        .where(F.col("count") > _TEMPLATE_FREQUENCY_THRESHOLD)
    )
    flagged = item_seeds.join(common_seeds, "seed", "left").withColumn(
        "is_common", F.isnotnull("count")
    )
    token = F.explode(F.sequence("place", F.col("place") + width - 1)).alias("token")
    templates = (
        flagged.where("is_common")
        .select("item", "size", token)
        .groupBy("item", "size")
        .agg(F.count_distinct("token").alias("presumed"))
        .where(~meets_threshold(F.col("presumed")))
    )
    return (
        flagged.join(templates, ["item", "size"], "left")
        .where(~F.col("is_common") | F.isnull("presumed"))
        .select("item", "size", "seed", F.zeroifnull("presumed").alias("presumed"))
    )


def _extract_excerpts(
    batch: pa.RecordBatch, known: Broadcast[BloomFilter], width: int
) -> pa.RecordBatch:
    """Return the seeds that pass the Bloom filter, with their tokens and token positions."""
    words = find_words(*code_points(batch["text"]))
    starts, _ = sliding_windows(words.offsets, width)
    seeds = range_hashes(words.hashes, starts, starts + width).view(np.int64)
    might_match = known.value.may_hold(seeds)
    starts = starts[might_match]
    covered = np.unique(starts[:, None] + np.arange(width))
    offsets = np.searchsorted(covered, words.offsets)
    positions = covered - words.offsets[sequence_indices(offsets)]
    return build_result_batch(
        batch,
        seeds=list_array(seeds[might_match], np.searchsorted(starts, words.offsets)),
        tokens=list_array(words.hashes[covered].view(np.int64), offsets),
        places=list_array(positions.astype(np.int32), offsets),
    ).filter(np.diff(offsets) > 0)


def _tile_batches(batches: Batches, min_match: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, tilings = [], []
        for pattern, tokens, positions in zip(
            batch["pattern"], batch["tokens"], batch["places"]
        ):
            positions = positions.values.to_numpy()
            gaps = np.flatnonzero(np.diff(positions) > 1) + 1
            text = np.insert(
                tokens.values.to_numpy().astype(object), gaps, None
            ).tolist()
            positions = np.insert(positions, gaps, -1).tolist()
            tiles = sorted(
                greedy_tiles(pattern.values.to_numpy().tolist(), text, min_match)
            )
            coverages.append(sum(tile.length for tile in tiles) / len(pattern))
            tilings.append(
                [(start, positions[index], length) for start, index, length in tiles]
            )
        yield (
            batch.drop_columns(["pattern", "tokens", "places"])
            .append_column("coverage", pa.array(coverages, pa.float64()))
            .append_column("tiles", pa.array(tilings, pa.list_(_TILE_ARROW_TYPE)))
        )
