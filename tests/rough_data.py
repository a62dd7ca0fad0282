"""Generate a small dataset covering the edge cases that the table schemas allow.

All data is synthetic, including the corrupted lines. Ride IDs, locations and timestamps are
sampled from small pools so that ties, duplicates and out-of-order messages are common.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from ridewait.sources.files import LOG_HEADER
from ridewait.sources.tables import TABLE_SCHEMAS

NAN = float("nan")
TOPIC_START = datetime(2013, 1, 29, 23, 48)
# This local time did not exist in New York: DST moved clocks from 02:00 to 03:00.
DST_GAP_TIME = datetime(2013, 3, 10, 2, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_POINTS = [
    *[(-73.98, 40.75)] * 5,
    (-73.9805, 40.7508),
    (-73.971, 40.75),
    (-73.98, 40.74),
    (-73.95, 40.78),
    (-74.05, 40.89),
    (-74.05, 40.701),
    (-73.8701, 40.6801),
    (-73.87, 40.75),
    (0.0, 0.0),
]
_WAIT_TIMES = [0, 0.5, 1, 3, 59.75, 60, 61, 120, 189, 189, 300.25, 451, 700, 1500]
_MESSAGE_TYPES = ["REQ", "ETA", "ETA", "ETA", "PKP"]
_MALFORMED_FIELDS = [
    *(
        "",
        " 7",
        "7 ",
        "+7",
        "-1",
        "1e9",
        ".5",
        "5.",
        "NaN",
        "0x1F",
        "٧",
        "7\n",
        "7\r7",
        "9" * 19,
    ),
    *(
        "2013-02-30 10:00:00",
        "2013-01-07 24:00:00",
        "2013-01-07 10:00:60",
        "2013-01-07T10:00:00",
    ),
    *(
        "2012-02-29 10:00:00",
        "2013-02-29 10:00:00",
        "pkp",
        '"ETA"',
        "ride_id",
        "1.5E2",
        "a,b",
    ),
]


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to ``folder`` as Parquet; any missing from ``tables`` is written empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        fields = (column.split() for column in ddl.split(","))
        schema = pa.schema(
            (field, _ARROW_TYPES[data_type]) for field, data_type in fields
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return each table's rows in random order, keyed by table name."""
    rng = Random(seed)
    tables = {
        "ride_messages": list(_generate_ride_messages(rng)),
        "log_lines": list(_generate_log_lines(rng)),
        "topic_records": list(_generate_topic_records(rng)),
        "staged_lines": list(_generate_staged_lines(rng)),
        "archive_lines": list(_generate_archive_lines(rng)),
        "taxi_trips": list(_generate_taxi_trips(rng)),
        "grid_settings": [
            (1, "standard", -74.05, -73.87, 40.68, 40.89, 20, 20, 60),
            (2, "by three seconds", -74.05, -73.87, 40.68, 40.89, 3, 2, 3),
            (3, "one bucket", -1.0, 1.0, -1.0, 1.0, 2, 5, 86_400),
            (4, "odd period", -74.05, -73.87, 40.68, 40.89, 20, 20, 420),
            (5, "no period", -74.05, -73.87, 40.68, 40.89, 20, 20, 0),
            (6, "flat box", -74.05, -74.05, 40.68, 40.89, 20, 20, 60),
            (7, "no columns", -74.05, -73.87, 40.68, 40.89, -2, 20, 60),
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng: Random) -> datetime:
    midnight = datetime(2013, 1, rng.choice([1, 7, 7, 8, 8, 15, 22, 22, 23]))
    max_steps = rng.choice([3, 30, 300])
    return midnight + timedelta(
        seconds=30 * rng.randint(-max_steps, max_steps) + rng.choice([0, 1])
    )


def _random_message(rng: Random, ts: datetime, rides: int) -> tuple:
    ride_id = 7 if rng.random() < 0.3 else rng.randrange(rides)
    return (
        ride_id,
        ts,
        *rng.choice(_POINTS),
        rng.choice(_WAIT_TIMES),
        rng.choice(_MESSAGE_TYPES),
    )


def _to_noisy_csv_line(rng: Random, fields: Sequence) -> str | None:
    values = [str(field) for field in fields]
    if rng.random() < 0.2:
        values[rng.randrange(len(values))] = rng.choice(_MALFORMED_FIELDS)
    line = ",".join(values)
    corrupted_lines = [
        None,
        "",
        LOG_HEADER,
        line[:20],
        line + line,
        line + "\r",
        line + "\r\n\n",
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.1 else line


def _generate_ride_messages(rng: Random) -> Iterator[tuple]:
    for seq in range(-5, 1500):
        ts = _random_timestamp(rng) + timedelta(
            microseconds=rng.choice([0, 1, 999_999])
        )
        row = [seq**3, *_random_message(rng, ts, rides=400)]
        if rng.random() < 0.1:
            column_index, value = rng.choice(
                [
                    *((i, None) for i in range(1, 7)),
                    (3, NAN),
                    (5, NAN),
                    (5, -1),
                    (6, "ETA "),
                ]
            )
            row[column_index] = value
        yield from [tuple(row)] * rng.choice([1, 1, 1, 3])
    yield from [(2**40, 7, datetime(2013, 1, 8), -73.98, 40.75, 189, "ETA")] * 400
    yield 2**62, 1001, DST_GAP_TIME, -73.98, 40.75, 86_400, "PKP"
    yield 2**62 + 1, 1002, datetime(
        1969, 12, 31, 23, 59, 59, 500_000
    ), -73.98, 40.75, 500, "PKP"
    yield 2**62 + 2, -1003, datetime(1970, 1, 1, 0, 1), -73.98, 40.75, 500, "PKP"


def _generate_log_lines(rng: Random) -> Iterator[tuple]:
    for line_id in range(900):
        fields = (
            rng.randrange(500),
            *_random_message(rng, _random_timestamp(rng), rides=50),
        )
        yield 3 * line_id, rng.choice(
            ["a.csv", "a.csv", "b c.csv"]
        ), _to_noisy_csv_line(rng, fields)
    yield 9_000, "only-a-header.csv", LOG_HEADER
    yield 9_001, "spring.csv", f"0,1,{DST_GAP_TIME},-73.98,40.75,86400,PKP"


def _generate_topic_records(rng: Random) -> Iterator[tuple]:
    for record_no in rng.sample(range(10**6), 900):
        minute = rng.choice([*range(9), *range(10, 17)])
        base_ts = TOPIC_START + timedelta(
            minutes=minute, seconds=rng.choice([0, 1, 2, 30, 59])
        )
        arrived_at = base_ts + timedelta(
            microseconds=rng.choice([0, 0, 250_500, 999_999])
        )
        delay = rng.choice(
            [0, 0, 0, 1, 1, -2, 60, 120, 121, 300, 600, 3_600, 9_000, -90_000]
        )
        message = list(
            _random_message(rng, base_ts - timedelta(seconds=delay), rides=60)
        )
        if rng.random() < 0.1:
            message[2] = round(rng.uniform(-74.05, -73.87), 4)
        line = _to_noisy_csv_line(rng, (rng.randrange(3), *message))
        yield record_no, record_no % 2, arrived_at, line and line + "\n"
        if rng.random() < 0.1:
            yield record_no + 10**6, 0, arrived_at + timedelta(
                minutes=rng.choice([0, 4])
            ), line


def _generate_staged_lines(rng: Random) -> Iterator[tuple]:
    for line_id in range(0, 600, 2):
        kind = rng.choice(["request", "eta", "pickup", "pickup", "Request", ""])
        line = _to_noisy_csv_line(
            rng, _random_message(rng, _random_timestamp(rng), rides=9)[:-1]
        )
        for copy_index in range(rng.choice([1, 1, 2])):
            yield line_id + copy_index, f"{kind}.csv", kind, line
    yield 9_000, "request.csv", "request", f"1,{DST_GAP_TIME},1e-5,-0,7.9"


def _generate_archive_lines(rng: Random) -> Iterator[tuple]:
    for line_id in range(400):
        _, ts, longitude, latitude, wait_time, _ = _random_message(
            rng, _random_timestamp(rng), rides=1
        )
        numeric_fields = {
            "longitude": longitude,
            "latitude": latitude,
            "wait_time": wait_time,
        }
        record = {
            name: rng.choice([value, str(value)])
            for name, value in numeric_fields.items()
        }
        record["timestamp"] = f"{ts:%Y-%m-%d:%H:%M:%S}"
        if rng.random() < 0.2:
            invalid_value = rng.choice(
                [None, True, [1], {"wait_time": "5"}, str(ts), *_MALFORMED_FIELDS]
            )
            record[rng.choice([*record, "extra"])] = invalid_value
        line = json.dumps(record, indent=rng.choice([None, None, 1]))
        corrupted_lines = [
            None,
            "",
            line[:-1],
            line + line,
            f"[{line}]",
            f"{line},{line}",
            f" {line}\r",
        ]
        corrupted_lines += [line.replace('"', "'"), line + " x"]
        partition_path = f"{rng.choice([ts, _random_timestamp(rng)]):%Y/%m/%d/%H}"
        yield line_id, partition_path, (
            rng.choice(corrupted_lines) if rng.random() < 0.2 else line
        )


def _generate_taxi_trips(rng: Random) -> Iterator[tuple]:
    for trip_id in range(-3, 500):
        pickup = _random_timestamp(rng)
        dropoff = pickup + timedelta(seconds=rng.choice([-1, 0, 600, 4_000]))
        timestamps = (
            (
                str(ts)
                if rng.random() < 0.9
                else rng.choice([None, f" {ts}", *_MALFORMED_FIELDS])
            )
            for ts in (pickup, dropoff)
        )
        locations = (
            rng.choice([*_POINTS, (None, 40.75), (NAN, 40.75)]) for _ in range(2)
        )
        wait_time = rng.choice([None, None, -5, 0, 1, 2, 3, 301, 86_401])
        trip = (*timestamps, 1, 2.5, *next(locations), *next(locations))
        yield trip_id, *trip, wait_time
        if rng.random() < 0.1:
            yield trip_id + 1_000, *trip, None
