"""Streaming jobs that maintain the open rides table and its change feed."""

from math import inf
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewait.functions.messages import UPDATE
from ridewait.operators.eventlog import with_message_type
from ridewait.operators.live import detect_state_changes
from ridewait.operators.rides import open_rides
from ridewait.session import cached
from ridewait.sources.stores import PendingSnapshot
from ridewait.streaming.base import ARRIVAL_ORDER, SnapshotJob

_CHANGES_SCHEMA = (
    "record_no bigint, ride_id bigint, ts timestamp_ntz, change_type string, "
    "old_zone int, new_zone int"
)


def compute_open_rides(messages: DataFrame) -> DataFrame:
    """Return the rides still open after ``messages``, each with its last record number."""
    return open_rides(messages, ARRIVAL_ORDER, last=["record_no"])


class OpenRides(SnapshotJob):
    """Tracks rides awaiting pickup. Rides are removed on pickup and never time out."""

    tables = {
        "open_rides": "ride_id bigint, zone int, eta double, last_record_no bigint"
    }
    _initial_rides: DataFrame | None = None

    def starting_from(self, rides: DataFrame) -> Self:
        """Use ``rides`` as the initial state, unless the job already has stored state."""
        self._initial_rides = rides.select("ride_id", "zone", "eta")
        return self

    def _is_starting(self) -> bool:
        return self._initial_rides is not None and self.state.version() < 0

    def most_open_rides(self) -> float:
        """Return an upper bound on the number of open rides at the start of the next batch."""
        return inf if self._is_starting() else self.state.size("open_rides")

    def with_open_rides(self, messages: DataFrame) -> DataFrame:
        """Add an update for each stored ride, with a null ``arrival`` so that it sorts first."""
        rides = (
            self._initial_rides
            if self._is_starting()
            else self.state.read("open_rides")
        )
        updates = rides.withColumnsRenamed(
            {"eta": "wait_time", "last_record_no": "record_no"}
        )
        return messages.unionByName(
            with_message_type(updates, UPDATE), allowMissingColumns=True
        )

    def write_open_rides(
        self, messages: DataFrame, snapshot: PendingSnapshot
    ) -> DataFrame:
        """Store and return the rides that are open after a batch of messages."""
        return snapshot.write(
            "open_rides", compute_open_rides(self.with_open_rides(messages))
        )

    def advance(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        self.write_open_rides(batch, snapshot)

    def result(self) -> DataFrame:
        return self.state.read("open_rides")


class RideStateChanges(OpenRides):
    """Appends a change record whenever a ride opens, changes zone or closes."""

    def advance(self, batch: DataFrame, snapshot: PendingSnapshot) -> None:
        with cached(batch):
            self.write_open_rides(batch, snapshot)
            changes = detect_state_changes(self.with_open_rides(batch), ARRIVAL_ORDER)
            batch_changes = changes.where(F.isnotnull("arrival"))
            self._table("changes", _CHANGES_SCHEMA).append(
                snapshot.number, batch_changes
            )

    def result(self) -> DataFrame:
        return self.committed(self._table("changes", _CHANGES_SCHEMA))
