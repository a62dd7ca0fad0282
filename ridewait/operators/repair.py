"""Repair quarantined log lines with unambiguous formatting errors so they can be replayed."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewait.functions.messages import TYPE_NAMES
from ridewait.operators.parsing import filter_accepted, parse_log_lines
from ridewait.schemas import LOG_FIELDS

# Regex replacements for known producer errors, applied in order to the uppercased line.
_REPAIR_RULES = {
    '"': "",
    "\N{MINUS SIGN}": "-",
    r"(\d)T(\d)": "$1 $2",
    " *, *": ",",
    rf",({'|'.join(TYPE_NAMES)})(\d)": ",$1\n$2",
}


def repair_lines(quarantine: DataFrame) -> DataFrame:
    """Return the messages recoverable from each ``raw_line``, indexed by ``piece``.

    Fixes quotes, padding, lowercase text, Unicode minus signs and ISO timestamps, and splits lines
    joined by a missing newline. Values are never inferred: every repaired line must pass the parser.
    """
    repaired_line = F.translate("raw_line", ascii_lowercase, ascii_uppercase)
    for pattern, replacement in _REPAIR_RULES.items():
        repaired_line = F.regexp_replace(repaired_line, pattern, replacement)
    passthrough_cols = [
        name for name in quarantine.columns if name not in ("raw_line", "reason")
    ]
    lines = quarantine.select(
        *passthrough_cols,
        F.posexplode(F.split(repaired_line, "\n")).alias("piece", "line"),
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(" \r")))
    return filter_accepted(parse_log_lines(trimmed)).select(
        *passthrough_cols, "piece", *LOG_FIELDS
    )
