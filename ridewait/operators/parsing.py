"""Parse raw lines and rows into typed messages.

The ``parse_`` functions keep every input row and column. They add the typed fields and a rejection
``reason``, which is null for valid lines. Use :func:`filter_accepted` and :func:`select_rejected`
to separate valid and invalid lines.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid, grid_zone
from ridewait.functions.messages import (
    PICKUP,
    REQUEST,
    TYPE_NAMES,
    UPDATE,
    is_type,
    is_valid_wait,
)
from ridewait.functions.text import ID, NUMBER, TIME, TextFormat, parse_timestamp
from ridewait.functions.times import SECOND, floor_time
from ridewait.primitives.projection import with_columns_no_pushdown
from ridewait.schemas import JSON_LINE_SCHEMA, LOG_FIELDS, NUMBER_FIELDS, PART_FIELDS

HEADER = "header"
# Message type for each kind of five-field file.
MSG_TYPE_BY_KIND = {"request": REQUEST, "eta": UPDATE, "pickup": PICKUP}

_FIELD_FORMATS = {
    "seq": ID,
    "ride_id": ID,
    "ts": TIME,
    "longitude": NUMBER,
    "latitude": NUMBER,
    "wait_time": NUMBER,
    "msg_type": TextFormat("|".join(TYPE_NAMES), "string"),
}
_PATTERNS = {name: text_format.pattern for name, text_format in _FIELD_FORMATS.items()}
# Stricter patterns that also guarantee a valid value. They exclude leap days and very long waits.
_FAST_PATH_PATTERNS = _PATTERNS | {
    "ts": (
        r"(?!0000)\d{4}-(?!02-29|02-3|0[469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"
        r" (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    ),
    "wait_time": r"\d{1,4}(?:\.\d++)?",
}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def split_fields(column: str, limit: int) -> Column:
    """Strip the line ending and split on commas. The last of ``limit`` fields holds the rest."""
    return F.split(F.expr(rf"trim(TRAILING '\r\n' FROM `{column}`)"), ",", limit)


def extract_raw_ride_id() -> Column:
    """Extract the unvalidated ride id field from a log ``line``."""
    return F.get(split_fields("line", 3), 1)


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Drop header rows anywhere in the log. A substring check avoids splitting other lines."""
    return lines.where(
        ~(F.col("line").contains("ride_id") & _is_header(extract_raw_ride_id()))
    )


def parse_log_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse seven-field log lines.

    ``reason`` is ``header`` for header rows, otherwise the first failed check among ``fields``,
    ``id``, ``time``, ``point``, ``wait`` and ``type``.
    """
    error_conditions = {
        HEADER: F.col("_is_header"),
        "fields": F.col("_miscounted"),
        "id": F.isnull("seq") | F.isnull("ride_id"),
        **_value_error_conditions(),
        "type": F.isnull("msg_type"),
    }
    return _with_rejection_reason(
        _with_csv_fields(lines, column, LOG_FIELDS), error_conditions
    )


def parse_part_lines(lines: DataFrame) -> DataFrame:
    """Parse five-field lines, deriving ``msg_type`` from the source file's ``kind``."""
    types = F.map_from_arrays(
        F.lit(list(MSG_TYPE_BY_KIND)), F.lit(list(MSG_TYPE_BY_KIND.values()))
    )
    labelled = lines.withColumn("msg_type", F.try_element_at(types, "kind"))
    error_conditions = {
        "fields": F.col("_miscounted"),
        "id": F.isnull("ride_id"),
        **_value_error_conditions(),
        "type": F.isnull("msg_type"),
    }
    return _with_rejection_reason(
        _with_csv_fields(labelled, "line", PART_FIELDS), error_conditions
    )


def parse_json_lines(lines: DataFrame) -> DataFrame:
    """Parse archived pickups. Lines that are not exactly one JSON object get reason ``json``."""
    # from_json ignores trailing content after the first value. To detect it, wrap the line in an
    # array whose next element must be a sentinel the line cannot contain: its own MD5 hash.
    sentinel = F.md5("line")
    wrapped = F.concat(
        F.lit("["), "line", F.lit(',{"timestamp":"'), sentinel, F.lit('"}]')
    )
    decoded = lines.withColumn(
        "_values",
        F.from_json(
            wrapped, f"array<struct<{JSON_LINE_SCHEMA}>>", _STRICT_JSON_OPTIONS
        ),
    )
    payload = F.get("_values", 0)
    has_sentinel = (F.size("_values") == 2) & (
        F.get("_values", 1)["timestamp"] == sentinel
    )
    typed = with_columns_no_pushdown(
        decoded,
        {
            "_is_object": has_sentinel.eqNullSafe(True) & payload.isNotNull(),
            "ts": parse_timestamp(payload["timestamp"], separator=":"),
            **{name: NUMBER.parse(payload[name]) for name in NUMBER_FIELDS},
        },
    )
    error_conditions = {"json": ~F.col("_is_object"), **_value_error_conditions()}
    return _with_rejection_reason(typed, error_conditions)


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Keep the valid lines and drop the ``reason`` column."""
    return parsed.where(F.isnull("reason")).drop("reason")


def is_rejected() -> Column:
    """Return a predicate matching rejected lines. Headers do not count as rejected."""
    return F.col("reason") != HEADER


def select_rejected(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given columns and ``reason`` from the rejected lines."""
    return parsed.where(is_rejected()).select(*columns, "reason")


def get_rejected_log_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Return the rejected log lines with their ``reason``."""
    candidates = _drop_known_valid_lines(
        lines, column, _csv_pattern(LOG_FIELDS, _FAST_PATH_PATTERNS)
    )
    return select_rejected(parse_log_lines(candidates, column), lines.columns)


def get_rejected_json_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected JSON archive lines with their ``reason``."""
    number_patterns = {name: _FAST_PATH_PATTERNS[name] for name in NUMBER_FIELDS}
    patterns = {
        "timestamp": _FAST_PATH_PATTERNS["ts"].replace(" ", ":"),
        **number_patterns,
    }
    body_pattern = ", ?".join(
        f'"{name}": ?"{pattern}"' for name, pattern in patterns.items()
    )
    candidates = _drop_known_valid_lines(lines, "line", rf"\A\{{{body_pattern}\}}\z")
    return select_rejected(parse_json_lines(candidates), lines.columns)


def extract_log_messages(
    lines: DataFrame, msg_types: Sequence[str], column: str = "line"
) -> DataFrame:
    """Extract valid messages of the given types. A substring prefilter avoids parsing the rest."""
    type_filters = (F.col(column).contains(f",{msg_type}") for msg_type in msg_types)
    candidates = lines.where(reduce(or_, type_filters))
    return filter_accepted(parse_log_lines(candidates, column)).where(
        is_type(*msg_types)
    )


def extract_log_pickups(lines: DataFrame) -> DataFrame:
    """Extract valid pickup messages from log lines."""
    return extract_log_messages(lines, [PICKUP])


def parse_pickups_and_rejects(lines: DataFrame) -> DataFrame:
    """Parse a log's pickups and rejected lines in one pass. Only rejects keep the raw ``line``."""
    is_known_valid = (
        F.col("line")
        .rlike(_csv_pattern(LOG_FIELDS, _FAST_PATH_PATTERNS))
        .eqNullSafe(True)
    )
    parsed = parse_log_lines(
        lines.where(F.col("line").contains(f",{PICKUP}") | ~is_known_valid)
    )
    return nullify_accepted_lines(parsed.where(is_type(PICKUP) | is_rejected()))


def nullify_accepted_lines(parsed: DataFrame) -> DataFrame:
    """Set ``line`` to null on all but rejected rows, so the parsed rows are cheap to cache."""
    return parsed.withColumn("line", F.when(is_rejected(), F.col("line")))


def filter_valid_messages(typed_log: DataFrame) -> DataFrame:
    """Keep the valid messages in a typed log and truncate ``ts`` to whole seconds."""
    has_ride_and_time = F.isnotnull("ride_id") & F.isnotnull("ts")
    is_valid = (
        has_ride_and_time & is_valid_wait(F.col("wait_time")) & is_type(*TYPE_NAMES)
    )
    return typed_log.where(is_valid).withColumn("ts", floor_time("ts", SECOND))


def with_zone(messages: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Add each row's ``zone``; null outside the grid."""
    return messages.withColumn("zone", grid_zone(grid=grid))


def _is_header(second_field: Column) -> Column:
    return second_field.eqNullSafe("ride_id")


def _value_error_conditions() -> dict[str, Column]:
    return {
        "time": F.isnull("ts"),
        "point": F.isnull("longitude") | F.isnull("latitude"),
        "wait": F.isnull("wait_time") | ~is_valid_wait(F.col("wait_time")),
    }


def _with_rejection_reason(
    typed: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Set ``reason`` from the first matching error condition and drop the temporary columns."""
    first_error = F.coalesce(
        *(F.when(cond, reason) for reason, cond in error_conditions.items())
    )
    output_cols = (name for name in typed.columns if not name.startswith("_"))
    return typed.select(*output_cols, first_error.alias("reason"))


def _drop_known_valid_lines(
    lines: DataFrame, column: str, valid_pattern: str
) -> DataFrame:
    """Drop lines matching ``valid_pattern`` to avoid parsing them when searching for rejects."""
    return lines.where(~F.col(column).rlike(valid_pattern).eqNullSafe(True))


def _csv_pattern(names: Sequence[str], patterns: Mapping[str, str]) -> str:
    fields = ",".join(f"(?:{patterns[name]})" for name in names)
    return rf"\A{fields}[\r\n]*\z"


def _with_csv_fields(lines: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Add the typed fields. Only lines that fail the full-line regex are checked field by field."""
    with_fields = lines.withColumns(
        {
            "_fields": split_fields(column, len(names) + 1),
            "_sound": F.col(column).rlike(_csv_pattern(names, _PATTERNS)),
        }
    )
    fields = F.col("_fields")
    is_well_formed = F.col("_sound")
    columns = {
        name: _FIELD_FORMATS[name].parse(F.get(fields, i), is_well_formed)
        for i, name in enumerate(names)
    }
    columns["_miscounted"] = ~F.size(fields).eqNullSafe(len(names))
    columns["_is_header"] = _is_header(F.get(fields, 1))
    return with_columns_no_pushdown(with_fields, columns)
