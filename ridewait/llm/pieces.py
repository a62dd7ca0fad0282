"""SentencePiece encoding with reproducible sampled segmentations, and lossless decoding."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.documents import text_or_empty
from ridewait.llm.kernels.arrays import list_array, lengths_to_offsets
from ridewait.llm.kernels.lattice import vocabulary_for
from ridewait.llm.tasks import map_texts, send_package, build_result_batch

ALPHA = 0.3

_SLICE_BYTES = 2**19


def sample_pieces(
    docs: DataFrame, model_file: str, alpha: float = ALPHA, seed: int = 0
) -> DataFrame:
    """Sample a segmentation per row and return ``doc_id``, ``ids``, ``n_pieces`` and ``lossless``.

    A segmentation's probability is proportional to the product of its piece probabilities raised to
    ``alpha`` (Kudo, 2018): 0 samples uniformly, and large values select only the best segmentation.
    BPE models have no probabilities, so a Zipf distribution is used. Sampling depends only on
    ``seed`` and the row's id and text, not on partitioning or retries. Use a different seed for
    each epoch.

    Text is not normalized. Out-of-vocabulary characters use byte fallback, as does the model's own
    whitespace marker. ``lossless`` is true if the ids decode back to the original text.

    Null or empty text produces no ids. Rows with the same text and ``doc_id`` (including null) get
    the same ids. Other columns are ignored. ``model_file`` only needs to exist on the driver.
    """
    if not 0 <= alpha <= 100:
        raise ValueError("alpha must be from 0 to 100")
    model = _broadcast_model(docs.sparkSession, model_file)

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary = vocabulary_for(model.value)
        seeds = batch["seed"].to_numpy().view(np.uint64)
        ids, offsets = vocabulary.sample(batch["text"], seeds, alpha)
        decoded = vocabulary.decode(ids, offsets)
        return build_result_batch(
            batch.drop_columns("seed"),
            ids=list_array(ids, offsets),
            n_pieces=np.diff(offsets),
            lossless=pa.array(map(str.__eq__, decoded, batch["text"].to_pylist())),
        )

    doc_id = F.col("doc_id").cast("bigint")
    seeded_docs = docs.select(
        doc_id, F.xxhash64(F.lit(seed), doc_id).alias("seed"), text_or_empty()
    )
    schema = "doc_id bigint, ids array<int>, n_pieces bigint, lossless boolean"
    return map_texts(seeded_docs, encode, schema, _SLICE_BYTES)


def decode_pieces(encoded_docs: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing any existing one.

    Null arrays, null elements and control pieces produce no text. Invalid UTF-8 bytes are replaced
    with U+FFFD. An out-of-vocabulary id fails the job, since it indicates the wrong model.
    """
    model = _broadcast_model(encoded_docs.sparkSession, model_file)
    send_package(encoded_docs.sparkSession.sparkContext)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        texts = vocabulary_for(model.value).decode(ids.flatten().to_numpy(), offsets)
        return pa.array(texts, pa.string())

    return encoded_docs.withColumn("text", decode(F.array_compact("ids")))


def _broadcast_model(spark: SparkSession, model_file: str) -> Broadcast[bytes]:
    """Check that the model loads on the driver, then broadcast it to the executors."""
    model = Path(model_file).read_bytes()
    vocabulary_for(model)
    return spark.sparkContext.broadcast(model)
