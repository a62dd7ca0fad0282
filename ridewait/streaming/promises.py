"""Per-ride streaming jobs: pickup matching, overdue alerts, slow pickups and ETA correction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.messages import PICKUP, REQUEST, UPDATE, is_type
from ridewait.functions.times import HOUR, floor_div, hour_of_day
from ridewait.models.eta_correction import correct_etas
from ridewait.operators import promises
from ridewait.operators.rides import filter_in_grid
from ridewait.session import (
    cached,
    materialize_for_reuse,
    run_together,
    short_lived_results,
)
from ridewait.sources.stores import PartitionedTable
from ridewait.streaming.base import (
    ARRIVAL_ORDER,
    AppendOnlyJob,
    StatefulAggregationJob,
    StreamJob,
    get_affected_partitions,
)

# Rides with nearby IDs are active at the same time, so a batch touches few buckets.
RIDES_PER_BLOCK = 2**16
NUM_RIDE_BUCKETS = 256

_REQUESTS_SCHEMA = (
    "record_no bigint, ride_id bigint, ts timestamp_ntz, zone int, wait_time double"
)
_WAITS_SCHEMA = "request struct<ride_id bigint, second bigint>, actual_wait int"
_ARRIVAL_POSITION_STRUCT = "struct<arrival bigint, record_no bigint>"
_PROMISES_SCHEMA = (
    f"ride_id bigint, promise struct<place {_ARRIVAL_POSITION_STRUCT}, ts timestamp_ntz, wait_time double>, "
    f"closed {_ARRIVAL_POSITION_STRUCT}, alerted boolean"
)
_ALERTS_SCHEMA = (
    "ride_id bigint, record_no bigint, ts timestamp_ntz, zone int, slip_seconds double"
)
_SCORES_SCHEMA = (
    "record_no bigint, ride_id bigint, zone int, wait_time double, peer_count bigint, "
    "shorter_share double, slow boolean"
)


class RequestPickupMatcher(StatefulAggregationJob):
    """Matches each request with its pickup, regardless of arrival order or lateness.

    A stream-stream join would pair all requests and pickups of a ride, and needs a watermark that
    drops late events. Instead, the state holds each ride's request and pickup times in seconds.
    Each batch appends its requests and the current waits of its rides. A pickup that arrives later
    can only shorten a wait, so the minimum is used.
    """

    message_types = (REQUEST, PICKUP)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        max_wait: int = HOUR,
    ) -> None:
        super().__init__(spark, folder, grid)
        self._max_wait = max_wait
        self._requests = self._table("requests", _REQUESTS_SCHEMA)
        self._waits = self._table("matches", _WAITS_SCHEMA)

    def summarise(self, df: DataFrame) -> DataFrame:
        return promises.collect_ride_event_times(df, self._max_wait)

    def record(self, df: DataFrame, summaries: DataFrame, batch_id: int) -> None:
        waits = promises.compute_shortest_waits(summaries, self._max_wait)
        run_together(
            self.spark,
            lambda: self._requests.append(batch_id, df.where(is_type(REQUEST))),
            lambda: self._waits.append(batch_id, waits),
        )

    def result(self) -> DataFrame:
        return promises.join_actual_waits(self._requests.read(), self._waits.read())


class OverdueAlerts(StreamJob):
    """Appends one alert per ride when its expected pickup is over ``max_slip`` seconds late.

    The alerted flag is not an aggregate of a ride's messages, so per-ride state is stored in a
    table with ``NUM_RIDE_BUCKETS`` buckets. A batch reads and rewrites only the affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        max_slip: float = 60,
    ) -> None:
        super().__init__(spark, folder, grid)
        self._max_slip = max_slip
        self._rides = PartitionedTable(spark, f"{folder}/rides", _PROMISES_SCHEMA)
        self._alerts = self._table("alerts", _ALERTS_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(
            floor_div(F.col("ride_id"), RIDES_PER_BLOCK), F.lit(NUM_RIDE_BUCKETS)
        )
        with cached(batch):
            if not (buckets := get_affected_partitions(batch, bucket)):
                return
            prev_state = self._rides.read_before(batch_id, buckets)
            rides = materialize_for_reuse(
                promises.aggregate_ride_promises(batch, prev_state, ARRIVAL_ORDER)
            )
            new_alerts = promises.detect_overdue_alerts(
                batch, rides, ARRIVAL_ORDER, self._max_slip
            )
            alerts = self._alerts.append(batch_id, new_alerts)
            updates = {
                "alerted": F.col("alerted") | F.isnotnull("slip_seconds"),
                "part": bucket,
            }
            new_state = rides.join(alerts, "ride_id", "left").withColumns(updates)
            self._rides.rewrite(batch_id, new_state)

    def result(self) -> DataFrame:
        return self._alerts.read()


class SlowPickups(StreamJob):
    """Ranks each pickup's wait against completed rides in ``history`` for its zone and hour."""

    message_types = (PICKUP,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        history: DataFrame,
    ) -> None:
        super().__init__(spark, folder, grid)
        with short_lived_results():
            pages = promises.build_peer_wait_pages(history)
            self._peers = self._keep(
                "peers", pages.orderBy("hour_of_day", "zone", "page")
            )
        self._scores = self._table("scores", _SCORES_SCHEMA)

    def prepare(self, parsed: DataFrame) -> DataFrame:
        return filter_in_grid(super().prepare(parsed))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            if hours := get_affected_partitions(batch, hour_of_day("ts")):
                pages = self._peers.where(F.col("hour_of_day").isin(hours))
                self._scores.append(batch_id, promises.rank_among_peers(batch, pages))

    def result(self) -> DataFrame:
        return self._scores.read()


class EtaCorrector(AppendOnlyJob):
    """Appends each reported ETA along with the corrected ETA from a trained ``model``."""

    message_types = (REQUEST, UPDATE)
    output = "corrections"
    schema = (
        "record_no bigint, ride_id bigint, reported_eta double, corrected_eta double"
    )

    def __init__(self, spark: SparkSession, folder: str, *, model: DataFrame) -> None:
        super().__init__(spark, folder)
        self._model = self._keep("model", model)

    def prepare(self, parsed: DataFrame) -> DataFrame:
        reported_eta = F.col("wait_time").alias("reported_eta")
        corrected = correct_etas(parsed, self._model)
        return corrected.select("record_no", "ride_id", reported_eta, "corrected_eta")
