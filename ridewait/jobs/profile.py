"""Build and store the typical-day profile."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.functions.grid import CITY_GRID, Grid
from ridewait.functions.text import serving_key
from ridewait.functions.times import DAY, MINUTE, validate_period
from ridewait.operators.parsing import (
    filter_accepted,
    parse_json_lines,
    parse_pickups_and_rejects,
    select_rejected,
    nullify_accepted_lines,
    with_zone,
)
from ridewait.operators.profile import typical_day
from ridewait.operators.rides import filter_pickups
from ridewait.operators.serving import (
    PROFILE_RECORD_SCHEMA,
    nest_by_time_bucket,
    explode_record_stats,
    upsert_cells,
)
from ridewait.schemas import PROFILE_SCHEMA
from ridewait.session import cached, run_together
from ridewait.sources.archive import scan_archive
from ridewait.sources.files import scan_lines
from ridewait.sources.keyvalue import KeyValueSink
from ridewait.sources.stores import PendingSnapshot, SnapshotStore

_TABLES = {
    "records": PROFILE_RECORD_SCHEMA,
    "quarantine": "line string, reason string",
    "upserted": f"{PROFILE_SCHEMA}, outcome string",
}


class ProfileStore:
    """Typical-day profile store with one serving record per time bucket of ``period`` seconds.

    Each write commits a new version, so readers never see a partial profile and reruns on the same
    input produce the same content. With ``merging``, :meth:`save` upserts into the stored profile
    instead of overwriting it. Writes also go to ``sink``, if provided.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: int = MINUTE,
        *,
        merging: bool = False,
        sink: KeyValueSink | None = None,
    ) -> None:
        self.folder = folder
        self.period = validate_period(period)
        self._spark = spark
        self._merging = merging
        self._sink = sink
        self._store = SnapshotStore(spark, folder, _TABLES)
        if (stored_period := self._store.notes().get("period", period)) != period:
            raise ValueError(
                f"{folder} has buckets of {stored_period} seconds, not {period}"
            )

    def save(self, profile: DataFrame, quarantine: DataFrame | None = None) -> None:
        """Upsert the profile if ``merging`` is enabled; otherwise overwrite the stored one."""
        (self.upsert if self._merging else self.replace)(profile, quarantine)

    def replace(self, profile: DataFrame, quarantine: DataFrame | None = None) -> None:
        """Overwrite the stored profile and save its quarantined lines.

        Every bucket key is written to the sink so that stale records for empty buckets are deleted.
        """
        with self._store.new_version() as snapshot:
            self._write(snapshot, profile, quarantine)
        if self._sink:
            key = serving_key(F.col("id"), self.period).alias("store_key")
            all_keys = self._spark.range(DAY // self.period).select(key)
            self._sink.write(all_keys.join(self.records(), "store_key", "left"))

    def upsert(
        self, profile: DataFrame, quarantine: DataFrame | None = None
    ) -> DataFrame:
        """Upsert cells into the stored profile and return all cells with their ``outcome``."""
        with self._store.new_version() as snapshot:
            merged = snapshot.write("upserted", upsert_cells(self.profile(), profile))
            self._write(snapshot, merged, quarantine)
        cells = self._store.read("upserted")
        if self._sink:
            upserted_cells = cells.where(F.col("outcome") != "kept")
            self._sink.upsert(nest_by_time_bucket(upserted_cells, self.period))
        return cells

    def _write(
        self,
        snapshot: PendingSnapshot,
        profile: DataFrame,
        quarantine: DataFrame | None = None,
    ) -> None:
        tables = {"records": nest_by_time_bucket(profile, self.period)}
        if quarantine is not None:
            tables["quarantine"] = quarantine
        snapshot.notes["period"] = self.period
        run_together(
            snapshot.spark,
            *(partial(snapshot.write, *table) for table in tables.items()),
        )

    def exists(self) -> bool:
        """Return whether a profile has been stored, even an empty one."""
        return self.version() >= 0

    def version(self) -> int:
        """Return the current version, which increases with each write; -1 before the first."""
        return self._store.version()

    def records(self) -> DataFrame:
        """Return the serving records."""
        return self._store.read("records")

    def profile(self) -> DataFrame:
        """Return the stored profile with one row per cell."""
        return explode_record_stats(self.records()).drop("store_key")

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines for the latest version."""
        return self._store.read("quarantine")


def profile_logs(
    spark: SparkSession, logs: str, store: ProfileStore, grid: Grid = CITY_GRID
) -> None:
    """Build and store a profile from the log files at ``logs``."""
    _write_profile(parse_pickups_and_rejects(scan_lines(spark, logs)), store, grid)


def profile_json_archive(
    spark: SparkSession, archive: str, store: ProfileStore, grid: Grid = CITY_GRID
) -> None:
    """Build and store a profile from the JSON pickups in all hourly folders under ``archive``."""
    parsed = nullify_accepted_lines(parse_json_lines(scan_lines(spark, archive)))
    _write_profile(parsed, store, grid)


def profile_hourly_archive(
    spark: SparkSession, archive: str, store: ProfileStore, grid: Grid = CITY_GRID
) -> None:
    """Build and store a profile from the topic's hourly Parquet archive."""
    pickups = filter_pickups(scan_archive(spark, archive))
    store.save(typical_day(with_zone(pickups, grid), store.period))


def _write_profile(parsed: DataFrame, store: ProfileStore, grid: Grid) -> None:
    """Save the profile and quarantined lines, caching the input so it is scanned only once."""
    projected = with_zone(parsed, grid).select(
        "ts", "zone", "wait_time", "line", "reason"
    )
    with cached(projected):
        store.save(
            typical_day(filter_accepted(projected), store.period),
            select_rejected(projected, ["line"]),
        )
