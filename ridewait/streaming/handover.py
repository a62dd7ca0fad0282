"""Bootstrap the live view from the stored log when no checkpoint exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.messages import PICKUP, TYPE_NAMES, UPDATE, is_type
from ridewait.operators.eventlog import with_message_type
from ridewait.operators.live import live_zone_stats
from ridewait.operators.parsing import (
    extract_log_messages,
    filter_valid_messages,
    with_zone,
)
from ridewait.operators.rides import open_rides, ride_state_aggs
from ridewait.schemas import ZONE_STATS_SCHEMA
from ridewait.sources.stores import PendingSnapshot, SnapshotStore
from ridewait.streaming.base import SnapshotJob


class BootstrappedLiveView(SnapshotJob):
    """A live view seeded with the open rides of a typed ``log``, streaming only later messages.

    The first run saves those rides, their view and the log's maximum ``seq`` under ``handover``.
    Later runs do not reread the log. The stream may contain typed messages or topic records and may
    start anywhere before the end of the log, but must continue the log's ``seq`` numbering.
    ``carried_count`` is the number of a zone's open rides carried over from the log.
    """

    tables = {
        "open_rides": "ride_id bigint, zone int, eta double, carried boolean",
        "view": f"{ZONE_STATS_SCHEMA}, carried_count bigint",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        grid: Grid = CITY_GRID,
        *,
        log: DataFrame,
    ) -> None:
        super().__init__(spark, folder, grid)
        self._handover = SnapshotStore(spark, f"{folder}/handover", self.tables)
        if self._handover.version() < 0:
            log_messages = with_zone(filter_valid_messages(log), grid)
            with self._handover.new_version() as pending:
                pending.notes["position"] = log_messages.agg(F.max("seq")).first()[0]
                _store(
                    open_rides(log_messages, ["seq"]).withColumn(
                        "carried", F.lit(True)
                    ),
                    pending,
                )

    def parse(self, records: DataFrame) -> DataFrame:
        if "payload" in records.columns:
            records = extract_log_messages(records, list(TYPE_NAMES), "payload")
        if (max_log_seq := self._handover.notes()["position"]) is not None:
            records = records.where(F.col("seq") > max_log_seq)
        messages = with_zone(filter_valid_messages(records), self.grid)
        return messages.select("seq", "ride_id", "zone", "wait_time", "msg_type")

    def advance(self, batch: DataFrame, pending: PendingSnapshot) -> None:
        previous_state = self.state if self.state.version() >= 0 else self._handover
        stored_rides = previous_state.read("open_rides").withColumnRenamed(
            "eta", "wait_time"
        )
        is_carried_over = F.bool_or("carried").eqNullSafe(True) & ~F.bool_or(
            is_type(PICKUP)
        )
        rides = (
            batch.unionByName(
                with_message_type(stored_rides, UPDATE), allowMissingColumns=True
            )
            .withColumn("is_new", F.isnotnull("seq"))
            .groupBy("ride_id")
            .agg(*ride_state_aggs(["is_new", "seq"]), is_carried_over.alias("carried"))
        )
        _store(rides.where(F.isnotnull("eta")), pending)

    def result(self) -> DataFrame:
        """Return the bootstrap and latest views, with ``stage`` set to ``start`` and ``end``."""
        latest_state = self.state if self.state.version() >= 0 else self._handover
        initial_view = self._handover.read("view").select(
            F.lit("start").alias("stage"), "*"
        )
        return initial_view.union(latest_state.read("view").select(F.lit("end"), "*"))


def _store(rides: DataFrame, pending: PendingSnapshot) -> None:
    stored_rides = pending.write("open_rides", rides)
    sums = {"carried_count": F.col("carried").cast("bigint")}
    pending.write(
        "view",
        live_zone_stats(stored_rides, most_etas=pending.size("open_rides"), sums=sums),
    )
