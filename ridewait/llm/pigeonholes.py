"""LSH bucketing that groups similar 64-bit fingerprints into comparison cells of bounded size.

When split into *b* blocks, two fingerprints within Hamming distance *r* match on at least *b* - *r*
blocks (Manku, Jain and Das Sarma, 2007). Each fingerprint is assigned one bucket per combination of
that many blocks, so every close pair shares at least one bucket.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.llm.components import EDGE_SCHEMA, connected_components, with_roots
from ridewait.llm.kernels.bit_planes import find_close_pairs
from ridewait.llm.tasks import Batches, map_batches
from ridewait.session import task_count
from ridewait.sources.scratch import Materializer

# Blocks are added until a bucket holds at most this many unrelated fingerprints on average.
EXPECTED_COLLISIONS = 64
# Buckets larger than this many bytes are split into chunks.
CHUNK_BYTES = 2**18

_ROW_BYTES = 32
_MAX_RADIUS = 15

# Takes a batch of complete cells, sorted by cell, and the cell id of each row.
CellFunction = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


def block_masks(radius: int, count: int) -> list[int]:
    """Return signed bit masks sized for ``count`` fingerprints.

    Any two fingerprints within Hamming distance ``radius`` match under at least one mask.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"the bit distance must be from 0 to {_MAX_RADIUS}")
    n_blocks = radius + 1
    while count > EXPECTED_COLLISIONS << (64 * (n_blocks - radius) // n_blocks):
        n_blocks += 1
    block_bits = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    masks = [
        sum(combination) for combination in combinations(block_bits, n_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


class LshBuckets:
    """Explodes each row over ``masks``, adding the ``mask`` index and a ``bucket`` key.

    ``rows`` must have a unique ``node``, a ``fingerprint`` and optionally ``text``. A bucket larger
    than ``CHUNK_BYTES`` is *oversized* and is processed in chunks rather than as a single unit.
    """

    def __init__(self, rows: DataFrame, radius: int, store: Materializer) -> None:
        self.masks = block_masks(radius, rows.count())
        self._radius, self._store = radius, store
        fingerprint = F.col("fingerprint")
        buckets = (
            F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in self.masks
        )
        self._rows = rows.select(
            "*", F.posexplode(F.array(*buckets)).alias("mask", "bucket")
        )
        sizes = self._rows.groupBy("bucket").agg(
            _chunks(F.sum(_estimate_row_bytes(rows))).alias("chunks")
        )
        self._crowded = store(sizes.where(F.col("chunks") > 1))

    def suspects(self) -> DataFrame:
        """Return each ``node`` that has a near neighbour or is in an oversized bucket.

        The result may contain duplicates.
        """
        cells = self._rows.join(self._crowded, "bucket", "left_anti").select(
            "node", "fingerprint", F.col("bucket").alias("cell")
        )
        find_matches = partial(
            _find_cross_group_matches,
            radius=self._radius,
            group="node",
            columns=["node"],
        )
        return _map_cells(cells, find_matches, "node bigint").union(
            self._crowded_rows().select("node")
        )

    def components(self, find_edges: CellFunction) -> DataFrame:
        """Return the :func:`connected_components` as if ``find_edges`` had run on whole buckets.

        An oversized bucket is usually dominated by one near-duplicate group, which salted chunks
        are enough to connect. Only rows outside the bucket's largest group then need to be compared
        with all other rows.
        """
        cell = F.xxhash64("bucket", F.pmod(_salt(), "chunks")).alias("cell")
        chunks = self._rows.join(self._crowded, "bucket", "left").select(
            *self._rows.columns, cell
        )
        roots = connected_components(
            _map_cells(chunks.drop("bucket"), find_edges, EDGE_SCHEMA), self._store
        )
        if self._crowded.isEmpty():
            return roots

        members = self._bordering(with_roots(self._crowded_rows(), roots))
        cells = _build_cross_group_cells(members, self._store).withColumn(
            "node", F.col("root")
        )
        merged_roots = connected_components(
            _map_cells(cells, find_edges, EDGE_SCHEMA), self._store
        )
        relabeled = with_roots(roots.toDF("member", "node"), merged_roots).select(
            "member", "root"
        )
        return self._store(merged_roots.union(relabeled))

    def _crowded_rows(self) -> DataFrame:
        return self._rows.join(self._crowded, "bucket", "left_semi")

    def _bordering(self, members: DataFrame) -> DataFrame:
        """Keep members with a near neighbour in another group, searching without shuffling text.

        If there is no ``text`` column, all members are kept.
        """
        if "text" not in members.columns:
            return self._store(members)
        join_keys = ["bucket", "node"]
        find_matches = partial(
            _find_cross_group_matches,
            radius=self._radius,
            group="root",
            columns=join_keys,
        )
        cells = _build_cross_group_cells(members.drop("text"), self._store)
        matches = _map_cells(cells, find_matches, "bucket bigint, node bigint")
        return self._store(members.join(matches, join_keys, "left_semi"))


def map_chunks(members: DataFrame, func: CellFunction, schema: str) -> DataFrame:
    """Apply ``func`` to salted chunks of each ``bucket``, whose row count is given by ``size``."""
    cell = F.xxhash64("bucket", F.pmod(_salt(), _chunks(F.col("size") * _ROW_BYTES)))
    return _map_cells(
        members.withColumn("cell", cell).drop("bucket", "size"), func, schema
    )


def map_across_groups(
    members: DataFrame, func: CellFunction, schema: str, store: Materializer
) -> DataFrame:
    """Apply ``func`` to cells covering all pairs with the same ``bucket`` and different ``root``."""
    return _map_cells(
        _build_cross_group_cells(members, store).drop("bucket"), func, schema
    )


def _build_cross_group_cells(members: DataFrame, store: Materializer) -> DataFrame:
    """Build one cell per pair of chunks in a bucket, skipping pairs within its largest group."""
    group_sizes = members.groupBy("bucket", "root").agg(
        F.sum(_estimate_row_bytes(members)).alias("bytes")
    )
    chunk_counts = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("bytes", "root"))["root"].alias("largest"),
        _chunks(F.max("bytes")).alias("inner"),
        _chunks(F.sum("bytes") - F.max("bytes")).alias("outer"),
    )
    # Inner chunks hold the largest group. Outer chunks hold the rest and are numbered first.
    n_inner = F.col("inner")
    n_outer = F.col("outer")
    is_inner = F.col("root") == F.col("largest")
    chunk_id = F.when(is_inner, n_outer + F.pmod(_salt(), n_inner)).otherwise(
        F.pmod(_salt(), n_outer)
    )
    paired_chunk_ids = F.sequence(
        F.lit(0), F.when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    )
    cell = F.xxhash64("bucket", F.sort_array(F.array(chunk_id, "other"))).alias("cell")
    return (
        members.join(store(chunk_counts.where(n_outer > 0)), "bucket")
        .withColumn("other", F.explode(F.array_remove(paired_chunk_ids, chunk_id)))
        .select(*members.columns, cell)
    )


def _estimate_row_bytes(rows: DataFrame) -> Column:
    return _ROW_BYTES + (F.octet_length("text") if "text" in rows.columns else F.lit(0))


def _chunks(size: Column) -> Column:
    return F.ceil(size / CHUNK_BYTES)


def _salt() -> Column:
    return F.xxhash64("bucket", "node")


def _map_cells(cells: DataFrame, func: CellFunction, schema: str) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        return (
            func(batch, batch["cell"].to_numpy())
            for batch in _align_batches_to_cells(batches)
            if len(batch)
        )

    partitioned = cells.repartition(task_count(cells.sparkSession), "cell")
    return map_batches(
        partitioned.sortWithinPartitions("cell"), process_partition, schema
    )


def _find_cross_group_matches(
    rows: pa.RecordBatch,
    cell_ids: np.ndarray,
    radius: int,
    group: str,
    columns: list[str],
) -> pa.RecordBatch:
    """Select ``columns`` from rows within ``radius`` of a same-cell row in another ``group``."""
    groups = rows[group].to_numpy()
    has_match = np.zeros(len(rows), bool)
    for left, right in find_close_pairs(
        cell_ids, rows["fingerprint"].to_numpy(), radius
    ):
        is_cross_group = groups[left] != groups[right]
        has_match[left[is_cross_group]] = has_match[right[is_cross_group]] = True
    return rows.select(columns).filter(has_match)


def _align_batches_to_cells(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by cell so that no cell spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        cell_ids = batch["cell"].to_numpy()
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        if last_cell_start or (
            pending and pending[0]["cell"][0].as_py() != cell_ids[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_cell_start)])
            pending = []
        pending.append(batch.slice(last_cell_start))
    if pending:
        yield pa.concat_batches(pending)
