"""Queries that run each operator on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.decontamination import flag_contaminated
from ridewait.llm.near_dedup import find_near_duplicate_groups
from ridewait.llm.pieces import sample_pieces
from ridewait.llm.quality import fit_quality_classifier, score_quality
from ridewait.llm.sharding import assign_shards, with_sizes
from ridewait.llm.span_dedup import drop_repeated_spans
from ridewait.llm.tables import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    read_table,
    tokenizer_file,
)
from ridewait.llm.token_files import read_token_files, write_token_files
from ridewait.llm.warc import read_archives, resolve_revisits, write_archives
from ridewait.session import new_workspace_path, repartition_scan
from ridewait.sources.scratch import stored


def token_files(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token files and read back each document's stream offset, token count and checksum."""
    output_dir = new_workspace_path(spark)
    tokenizer = tokenizer_file(BYTE_BPE_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer, end_id
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen text spans from each document and report what was removed."""
    cleaned = drop_repeated_spans(_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "removed_bytes", "removed_spans")


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read back each page's record metadata."""
    files = write_archives(
        read_table(spark, data_dir, "pages"), new_workspace_path(spark)
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    reference_columns = ["offset", "record_id", "refers_to_record"]
    index = read_archives(files).select(*columns, *reference_columns, "error")
    return resolve_revisits(stored(index)).select(*columns, "refers_to", "error")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, with the matching item and match locations."""
    benchmark = read_table(spark, data_dir, "benchmark")
    flagged = flag_contaminated(_documents(spark, data_dir), benchmark)
    return flagged.select("doc_id", "contaminated", "coverage", "item_id", "tiles")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's junk and toxicity risk, using source as host and language as path."""
    docs = _documents(spark, data_dir)
    models = fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, models, host=F.col("source"), path=F.col("lang"))
    return scored.select(
        "doc_id", "keep", "junk_risk", "toxic_risk", "junk_prior", "toxic_prior"
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample a SentencePiece segmentation of each document and check that it round-trips."""
    model_file = tokenizer_file(PIECE_MODEL_FILE, tokenizer_dir)
    return sample_pieces(_documents(spark, data_dir), model_file, seed=seed)


def balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign each document a shard and slot.

    Shards are balanced by bytes, so adding a shard may reassign any row.
    """
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = with_sizes(docs).select("doc_id", "size", "text_crc32")
    return assign_shards(doc_sizes, n_shards).select(
        *doc_sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(_documents(spark, data_dir))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(read_table(spark, data_dir, "documents"))
