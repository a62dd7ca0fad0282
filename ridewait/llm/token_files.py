"""Read and write a corpus as a single stream of token ids in Simple-8b files.

See :mod:`.kernels.token_file` for the file format and :mod:`.task_files` for the commit protocol.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.documents import KEY_COLUMNS, key_columns, text_or_empty
from ridewait.llm.kernels.arrays import lengths_to_offsets
from ridewait.llm.kernels.byte_bpe import encoder_for
from ridewait.llm.kernels.text import binary_array
from ridewait.llm.kernels.token_file import TokenFile, TokenFileWriter
from ridewait.llm.prefix_sums import with_prefix_sums
from ridewait.llm.task_files import (
    create_file,
    qualify_path,
    open_file,
    read_manifest,
    write_manifest,
)
from ridewait.llm.tasks import Batches, map_batches, slice_batches
from ridewait.session import task_count
from ridewait.sources.scratch import scratch_tables

FILE_TOKENS = 2**26

_ENCODE_BATCH_BYTES = 2**22
_DECODE_BATCH_IDS = 2**18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and is only needed on the driver. The writer
    rolls over to a new file after the first batch that brings it to ``file_tokens``. The manifest
    records ``n_documents``, ``n_tokens`` and the ``start`` offset in the stream for each ``file``.

    All rows are written, including duplicates. Null or empty text produces only the end id. Null
    ids sort last, and ties are ordered deterministically. Other columns are ignored. Empty input
    produces an empty manifest. ``folder`` must not have been written to before.
    """
    spark = docs.sparkSession
    folder = qualify_path(spark, folder)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    sorted_df = (
        docs.select(*key_columns(), F.col("doc_id").cast("bigint"), text_or_empty())
        .repartitionByRange(task_count(spark), *KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
        .drop(*KEY_COLUMNS)
    )
    write_partition = partial(
        _write, folder=folder, tokenizer=tokenizer_bc, end_id=end_id, limit=file_tokens
    )
    schema = "file string, n_documents bigint, n_tokens bigint"
    with scratch_tables(spark) as materialize:
        files_df = materialize(map_batches(sorted_df, write_partition, schema))
        manifest_df, _ = with_prefix_sums(
            files_df, ["file"], {"start": F.col("n_tokens")}
        )
        write_manifest(manifest_df, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the stream. ``ids`` holds little-endian uint32
    values, the layout a trainer memory-maps. The job fails if a file is truncated or inconsistent
    with its metadata tables.
    """
    files_df = (
        read_manifest(spark, folder)
        .select("path", "start")
        .repartition(task_count(spark))
    )
    return map_batches(
        files_df, _read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _write(
    batches: Batches, folder: str, tokenizer: Broadcast[str], end_id: int, limit: int
) -> Iterator[pa.RecordBatch]:
    chunks = slice_batches(batches, min(_ENCODE_BATCH_BYTES, limit))
    for file_index, first_chunk in enumerate(chunks):
        name, stream = create_file(folder, file_index, ".s8b")
        with stream:
            writer = TokenFileWriter(stream)
            for chunk in chain([first_chunk], chunks):
                ids, offsets = encoder_for(tokenizer.value).encode(chunk["text"])
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                writer.append(
                    chunk["doc_id"], ids_with_eos, offsets + np.arange(len(offsets))
                )
                if writer.n_tokens >= limit:
                    break
            writer.finish()
        entry = {
            "file": name,
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read(batches: Batches) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(entry["path"]) as stream:
            reader = TokenFile(stream)
            offsets = lengths_to_offsets(reader.lengths)
            chunk_starts = np.flatnonzero(
                np.diff(offsets[:-1] // _DECODE_BATCH_IDS, prepend=-1)
            )
            for start, end in pairwise([*chunk_starts, len(reader.lengths)]):
                id_bytes = (
                    reader.ids(offsets[start], offsets[end])
                    .astype("<u4")
                    .view(np.uint8)
                )
                ids = binary_array(
                    id_bytes, 4 * (offsets[start : end + 1] - offsets[start])
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": entry["start"] + offsets[start:end],
                        "n_tokens": reader.lengths[start:end],
                        "ids": ids.cast(pa.binary()),
                    }
                )
