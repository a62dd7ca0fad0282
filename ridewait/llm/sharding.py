"""Split documents into contiguous shards of nearly equal byte size, using only built-in functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewait.llm.documents import text_or_empty
from ridewait.llm.expressions import temp_column_name
from ridewait.llm.prefix_sums import with_prefix_sums
from ridewait.session import task_count

ROW_OVERHEAD_BYTES = 16
# The shard count is capped because each shard's first row index is broadcast.
MAX_SHARDS = 1_000_000


def with_sizes(docs: DataFrame, overhead: int = ROW_OVERHEAD_BYTES) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus ``overhead``) and ``text_crc32``. Null text counts as empty."""
    text_bytes = text_or_empty().cast("binary")
    size = F.length(text_bytes).cast("bigint") + overhead
    return docs.withColumns({"size": size, "text_crc32": F.crc32(text_bytes)})


def assign_shards(sized_df: DataFrame, num_shards: int) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot`` (index in the shard) to :func:`with_sizes` output.

    Rows are ordered by ``doc_id`` and their cumulative size is split into equal byte ranges. Each
    row is assigned to the shard containing its midpoint, so every shard covers a contiguous id
    range and deviates from the mean size by at most the size of the largest row. A shard can be
    empty only if a row exceeds that mean. All other columns are passed through, so drop the text
    first if only the assignment is needed.

    Null ids sort last, and ties are broken by checksum and size. Duplicate rows each get their own
    slot. Empty input returns an empty DataFrame.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    offset_col = temp_column_name()
    row_index_col = temp_column_name()
    first_row_col = temp_column_name()
    offsets_df, totals = with_prefix_sums(
        sized_df,
        [F.asc_nulls_last("doc_id"), "text_crc32", "size"],
        {offset_col: F.col("size"), row_index_col: F.lit(1)},
    )
    twice_midpoint = (2 * F.col(offset_col) + F.col("size")).cast("decimal(20, 0)")
    shard = F.call_function(
        "div", twice_midpoint * num_shards, F.lit(max(2 * totals[offset_col], 1))
    )
    sharded_df = offsets_df.withColumn(
        "shard", F.least(shard, F.lit(num_shards - 1)).cast("int")
    )

    join_key = temp_column_name()
    shard_starts_df = sharded_df.groupBy(F.col("shard").alias(join_key)).agg(
        F.min(row_index_col).alias(first_row_col)
    )
    return (
        sharded_df.join(F.broadcast(shard_starts_df), F.col("shard") == F.col(join_key))
        .withColumn("slot", F.col(row_index_col) - F.col(first_row_col))
        .drop(offset_col, row_index_col, join_key, first_row_col)
    )


def write_shards(docs: DataFrame, folder: str, num_shards: int) -> None:
    """Write documents as Parquet partitioned by ``shard``, with a sorted slot range in each file.

    A large shard is written by several tasks.
    """
    sharded_df = assign_shards(with_sizes(docs), num_shards)
    partitioned_df = sharded_df.repartitionByRange(
        task_count(docs.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)
