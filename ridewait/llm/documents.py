"""Document conventions shared by the operators, and helpers to join results back to documents.

A documents table has an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

- Null text is treated as an empty string. Texts are never truncated.
- Documents are ordered by id, nulls last. Different texts with the same id are distinct documents,
  in a deterministic but arbitrary order.
- Rows with the same id and text are one document, and all get the same result.
- Other columns pass through unchanged, unless a result column of the same name overwrites them.
- Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.llm.bloom import split_by_filter
from ridewait.llm.expressions import temp_column_name

# Non-null composite key that identifies and orders documents.
KEY_COLUMNS = ["doc_order", "variant"]
KEY_SCHEMA = "doc_order bigint, variant int"

_MAX_DOC_ORDER = 2**63 - 1


def key_columns(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Return the expressions that compute ``KEY_COLUMNS``."""
    doc_order = F.coalesce(F.col(id_column).cast("bigint"), F.lit(_MAX_DOC_ORDER))
    return [doc_order.alias(KEY_COLUMNS[0]), F.hash(text_column).alias(KEY_COLUMNS[1])]


def text_or_empty(text_column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(text_column), F.lit("")).alias(text_column)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the ``KEY_COLUMNS`` and ``text`` of each row."""
    return docs.select(*key_columns(), text_or_empty())


def join_results(
    docs: DataFrame,
    results: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Left join ``results`` onto ``docs``. ``results`` must be unique on ``KEY_COLUMNS``."""
    temp_names = {name: temp_column_name() for name in results.columns}
    join_keys = [temp_names[name] for name in KEY_COLUMNS]
    return (
        docs.withColumns(dict(zip(join_keys, key_columns(id_column, text_column))))
        .join(results.withColumnsRenamed(temp_names), join_keys, "left")
        .withColumns(
            {
                name: F.col(temp_names[name])
                for name in temp_names
                if name not in KEY_COLUMNS
            }
        )
        .drop(*temp_names.values())
    )


def join_sparse_results(
    docs: DataFrame,
    results: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Like :func:`join_results`, but for sparse, materialized ``results``.

    Rows that a Bloom filter rules out skip the join and are not shuffled.
    """
    doc_order, _ = key_columns(id_column, text_column)
    candidates, unmatched = split_by_filter(
        docs, F.xxhash64(doc_order), results, F.xxhash64(KEY_COLUMNS[0])
    )
    nulls = {
        field.name: F.lit(None).cast(field.dataType)
        for field in results.drop(*KEY_COLUMNS).schema
    }
    # Use a shuffle hash join to avoid sorting the texts.
    joined = join_results(
        candidates, results.hint("shuffle_hash"), id_column, text_column
    )
    return joined.union(unmatched.withColumns(nulls))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the ``text`` column and recompute ``n_chars`` if it is present."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("bigint"))
