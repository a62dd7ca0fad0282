"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.llm.tables import TABLE_SCHEMAS
from tests.samples import table

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc_order",
    "variant",
    "node",
    "fingerprint",
    "first",
    "span",
    "root",
    "site",
    "a.b",
]

_SYLLABLES = [onset + vowel for onset in "bdfgklmnprstvz" for vowel in "aeiouéü"]


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words deterministically from ``seed``."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_sentence(seed: int, length: int = 10) -> str:
    return " ".join(words(seed, length)).capitalize() + "."


def make_text(seed: int, num_sentences: int = 6, separator: str = " ") -> str:
    return separator.join(make_sentence(seed * 10**6 + i) for i in range(num_sentences))


def documents(
    spark: SparkSession, texts: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame from ``(doc_id, text)`` pairs."""
    rows = [
        (doc_id, text, *(("en", "feed", len(text)) if text else (None, None, None)))
        for doc_id, text in texts
    ]
    return table(spark, TABLE_SCHEMAS["documents"], rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def sort_null_safe(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)


LONG_TEXT = make_text(900, 6_000, "\n")
# Null and empty texts, a null ID, a duplicate row, two texts sharing an ID, and very long texts.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (None, make_text(904)),
    (905, make_text(905)),
    (905, make_text(905)),
    (906, make_text(906)),
    (906, make_text(907)),
    (908, LONG_TEXT),
    (909, "x" * 200_000),
    (-5, "Ünï 語 🙂\x00▁ end"),
]
