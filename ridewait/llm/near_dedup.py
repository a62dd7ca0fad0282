"""Near-duplicate document detection using SimHash and bit-sliced comparison."""

from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridewait.llm.components import with_roots
from ridewait.llm.documents import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    key_columns,
    text_or_empty,
    join_sparse_results,
)
from ridewait.llm.expressions import temp_column_name
from ridewait.llm.kernels.arrays import simhash, lengths_to_offsets
from ridewait.llm.kernels.bit_planes import find_close_pairs
from ridewait.llm.kernels.forest import UnionFind
from ridewait.llm.pigeonholes import LshBuckets
from ridewait.llm.tasks import map_texts, build_result_batch
from ridewait.primitives.skew import salted_join
from ridewait.sources.scratch import scratch_tables, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. Each shingle of
    ``shingle_words`` words (or the whole text, if shorter) is hashed with XXH64. ``fingerprint`` is
    the SimHash as 16 hex digits: a bit is set if it is set in more than half of the hashes. It is
    zero for null or blank text. Fingerprints are linked if their Hamming distance is at most
    ``max_distance``. ``component_id`` is the smallest id in the connected component, and is null
    only if all of its ids are null. ``component_size`` counts rows, including duplicates.

    Fingerprints are deduplicated before comparison, so exact duplicates add no comparisons.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from :func:`find_near_duplicate_groups`.

    The group's first document is kept. Ties between rows with the same id and text are broken
    arbitrarily.
    """
    is_first_col = temp_column_name()
    rank_col = temp_column_name()
    is_first_in_group = F.struct(*KEY_COLUMNS) == F.col("first").dropFields("doc_id")
    duplicate_keys = stored(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .where(F.col("component_size") > 1)
        .groupBy(*KEY_COLUMNS, is_first_in_group.alias(is_first_col))
        .count()
        .where(~F.col(is_first_col) | (F.col("count") > 1))
        .drop("count")
    )
    flagged = join_sparse_results(docs, duplicate_keys)
    unique = flagged.where(F.col(is_first_col).isNull()).drop(is_first_col)
    if duplicate_keys.where(F.col(is_first_col)).isEmpty():
        return unique
    # Spark also applies the one-row limit map-side, which avoids shuffling heavily duplicated rows.
    doc_window = Window.partitionBy("doc_id", F.hash("text")).orderBy("doc_id")
    ranked = flagged.where(F.col(is_first_col)).withColumn(
        rank_col, F.row_number().over(doc_window)
    )
    return unique.union(ranked.where(F.col(rank_col) == 1).drop(is_first_col, rank_col))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, id and fingerprint, with its group's ``first`` document and size."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = stored(
        map_texts(
            docs.select(
                *key_columns(), F.col("doc_id").cast("bigint"), text_or_empty()
            ),
            partial(_compute_fingerprints, shingle_words=shingle_words),
            f"{KEY_SCHEMA}, doc_id bigint, fingerprint bigint",
        )
    )
    with scratch_tables(docs.sparkSession) as store:
        distinct_fingerprints = store(
            fingerprints.groupBy("fingerprint").agg(
                F.min(F.struct(*KEY_COLUMNS, "doc_id")).alias("first"),
                F.count("*").alias("copies"),
            )
        )
        nodes = distinct_fingerprints.withColumn("node", F.col("fingerprint"))
        buckets = LshBuckets(nodes.select("node", "fingerprint"), max_distance, store)
        components = with_roots(
            nodes,
            buckets.components(partial(_find_duplicate_edges, radius=max_distance)),
        )
        groups = store(
            components.groupBy("root").agg(
                F.min("first").alias("first"),
                F.sum("copies").alias("component_size"),
                F.count("*").alias("members"),
            )
        )
        members = components.drop("first")
        labels = stored(
            salted_join(
                members, groups, "root", row_id="fingerprint", counted="members"
            )
        )
    return salted_join(
        fingerprints, labels, "fingerprint", row_id="doc_order", counted="copies"
    )


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    shingles, counts = [], []
    for text in batch["text"].cast(pa.large_binary()).to_pylist():
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles.append(zip(*(words[start:] for start in range(width))))
        counts.append(len(words) - width + 1 if words else 0)
    shingle_bytes = map(b" ".join, chain.from_iterable(shingles))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingle_bytes, repeat(_SEED)), np.uint64, sum(counts)
    )
    return build_result_batch(
        batch, fingerprint=simhash(hashes, lengths_to_offsets(counts))
    )


def _find_duplicate_edges(
    rows: pa.RecordBatch, cell_ids: np.ndarray, radius: int
) -> pa.RecordBatch:
    union_find = UnionFind(rows["node"].to_numpy())
    for left, right in find_close_pairs(
        cell_ids, rows["fingerprint"].to_numpy(), radius
    ):
        union_find.connect(left, right)
    return union_find.links()
