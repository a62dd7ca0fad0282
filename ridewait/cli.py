"""Wait-time analytics for ride-hailing: run a batch job, a streaming job or a query."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ridewait.functions.messages import PICKUP, TYPE_NAMES
from ridewait.functions.times import MINUTE
from ridewait.jobs import logs, profile
from ridewait.jobs.compaction import compact_archive
from ridewait.jobs.incremental import (
    IncrementalTypicalDay,
    RideTable,
    RollingTypicalDay,
)
from ridewait.jobs.publish import prepare_raw_lines, publish_to_folder, publish_to_kafka
from ridewait.models.eta_correction import fit_eta_model
from ridewait.operators.eventlog import UPDATE_STEP
from ridewait.operators.parsing import MSG_TYPE_BY_KIND, extract_log_messages, with_zone
from ridewait.operators.profile import typical_day as profile_of
from ridewait.operators.rides import filter_in_grid, filter_pickups, served_rides
from ridewait.plans.catalog import query_catalog
from ridewait.session import RECOMMENDED_SETTINGS
from ridewait.sources.archive import scan_archive
from ridewait.sources.files import scan_lines, scan_numbered_lines, scan_trips_csv
from ridewait.sources.keyvalue import KeyValueSink
from ridewait.sources.topic import is_kafka, stream_records
from ridewait.streaming.base import StreamJob
from ridewait.streaming.handover import BootstrappedLiveView
from ridewait.streaming.history import LastKnownZones, WorseStreaks, ZoneHistory
from ridewait.streaming.landing import Deduplicator, HourlyArchiver, MessageTable
from ridewait.streaming.live import ExpiringLiveZones, LiveZones, NowVsTypical
from ridewait.streaming.promises import (
    EtaCorrector,
    OverdueAlerts,
    RequestPickupMatcher,
    SlowPickups,
)
from ridewait.streaming.rehearsal import simulate_day
from ridewait.streaming.rides import OpenRides, RideStateChanges
from ridewait.streaming.windows import (
    DeliveryLag,
    DemandWindows,
    RequestBursts,
    StreamClock,
)

_PROFILE_JOBS = {
    "log": profile.profile_logs,
    "json": profile.profile_json_archive,
    "archive": profile.profile_hourly_archive,
}
_INCREMENTAL_TABLES = {
    "rides": (RideTable, tuple(TYPE_NAMES)),
    "rolling-week": (RollingTypicalDay, (PICKUP,)),
    "typical-day": (IncrementalTypicalDay, (PICKUP,)),
}
_STREAM_JOBS = {
    "archive": HourlyArchiver,
    "bursts": RequestBursts,
    "changes": RideStateChanges,
    "clock": StreamClock,
    "dedupe": Deduplicator,
    "demand": DemandWindows,
    "expiring": ExpiringLiveZones,
    "history": ZoneHistory,
    "lag": DeliveryLag,
    "last-known": LastKnownZones,
    "matches": RequestPickupMatcher,
    "messages": MessageTable,
    "open-rides": OpenRides,
    "overdue": OverdueAlerts,
}

_ARGUMENTS = {
    "name": {
        "choices": query_catalog(),
        "metavar": "name",
        "help": "one of the queries below",
    },
    "job": {"choices": _STREAM_JOBS},
    "scorer": {"choices": ("corrections", "slow-pickups", "streaks")},
    "table": {"choices": _INCREMENTAL_TABLES},
    "data_dir": {"help": "folder of Parquet tables"},
    "trips": {"help": "trip CSV file or folder, with a header"},
    "logs": {"help": "log file or folder"},
    "history": {
        "help": "log files, JSON lines of pickups, or an hourly Parquet archive"
    },
    "requests": {"help": "five-field request file or folder"},
    "archive": {"help": "hourly Parquet archive"},
    "topic": {"help": "topic folder, or kafka://<brokers>/<topic>"},
    "sources": {"nargs": "+", "help": "topic folders, or kafka://<brokers>/<topics>"},
    "output": {"help": "folder to create"},
    "--output": {
        "help": "write the result here as Parquet instead of showing its first rows"
    },
    "--store": {"required": True, "help": "folder of the job's tables"},
    "--checkpoint": {"required": True, "help": "folder of the stream's position"},
    "--interval": {
        "default": "1 second",
        "help": "time between batches (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "process what is new, then end"},
    "--time-zone": {
        "default": "UTC",
        "help": "zone of the cars' clocks, for Kafka arrival times",
    },
    "--typical-day": {
        "help": "store of a typical day to compare with after every batch"
    },
    "--redis": {
        "type": KeyValueSink.redis,
        "metavar": "URL",
        "help": "also write to this server",
    },
    "--serve": {
        "metavar": "FOLDER",
        "help": "also write each serving record here, as a JSON file",
    },
    "--upsert": {
        "action": "store_true",
        "help": "keep the stored cells that the new day lacks",
    },
    "--source": {
        "help": "a name for a log that still grows; by default its content identifies it"
    },
    "--positions": {
        "help": "for Kafka: the folder that keeps how far each log has been sent"
    },
    "--period": {
        "type": int,
        "default": MINUTE,
        "help": "seconds per time bucket (default: 60)",
    },
    "--format": {
        "choices": _PROFILE_JOBS,
        "default": "log",
        "help": "default: %(default)s",
    },
    "--day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "such as 2013-01-07",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "a date and time",
    },
    "--step": {
        "type": int,
        "default": UPDATE_STEP,
        "help": "seconds between updates (default: 2)",
    },
    "--load": {
        "required": True,
        "help": "a name for the load; each name is merged only once",
    },
    "--strict": {"action": "store_true", "help": "fail on a rejected line"},
    "--commits": {
        "type": int,
        "default": 1,
        "help": "send in this many successive steps",
    },
    **{
        f"--{kind}": {"help": f"five-field {kind} file or folder"}
        for kind in MSG_TYPE_BY_KIND
    },
}
_STREAM_ARGUMENTS = (
    "sources",
    "--store",
    "--checkpoint",
    "--interval",
    "--once",
    "--time-zone",
)
_SINK_ARGUMENTS = ("--redis", "--serve")
_PART_ARGUMENTS = tuple(f"--{kind}" for kind in MSG_TYPE_BY_KIND)

Command = Callable[[SparkSession, Namespace], None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _command(*arguments: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand of the same name with the given ``_ARGUMENTS`` keys."""

    def register(handler: Command) -> Command:
        _COMMANDS[handler] = arguments
        return handler

    return register


@_command("history", "--store", "--format", "--period", "--upsert", *_SINK_ARGUMENTS)
def typical_day(spark: SparkSession, args: Namespace) -> None:
    """Build and store the typical-day profile."""
    sink = _sink(spark, args)
    store = profile.ProfileStore(
        spark, args.store, args.period, merging=args.upsert, sink=sink
    )
    _PROFILE_JOBS[args.format](spark, args.history, store)


@_command(*_STREAM_ARGUMENTS, "--typical-day", "--period", *_SINK_ARGUMENTS)
def live(spark: SparkSession, args: Namespace) -> None:
    """Maintain the live view and the stream clock from a topic."""
    if args.typical_day:
        profile_store = profile.ProfileStore(spark, args.typical_day, args.period)
        job = NowVsTypical(
            spark, args.store, typical=profile_store, sink=_sink(spark, args)
        )
    else:
        job = LiveZones(spark, args.store, period=args.period, sink=_sink(spark, args))
    _run_stream(job, args)


@_command("archive", *_STREAM_ARGUMENTS)
def live_from_log(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap the live view from an hourly archive, then consume the topic's later messages."""
    job = BootstrappedLiveView(spark, args.store, log=scan_archive(spark, args.archive))
    _run_stream(job, args)


@_command("job", *_STREAM_ARGUMENTS, *_SINK_ARGUMENTS)
def stream(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming job on a topic."""
    job_cls = _STREAM_JOBS[args.job]
    sink = _sink(spark, args)
    if sink and job_cls is not LastKnownZones:
        raise SystemExit("of these jobs, only last-known writes serving records")
    _run_stream(
        job_cls(spark, args.store, sink=sink) if sink else job_cls(spark, args.store),
        args,
    )


@_command("scorer", "archive", *_STREAM_ARGUMENTS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score a topic's messages against historical data from an hourly archive."""
    history = with_zone(scan_archive(spark, args.archive))
    if args.scorer == "corrections":
        job = EtaCorrector(spark, args.store, model=fit_eta_model(history))
    elif args.scorer == "slow-pickups":
        job = SlowPickups(
            spark, args.store, history=filter_in_grid(served_rides(history))
        )
    else:
        job = WorseStreaks(
            spark, args.store, profile=profile_of(filter_pickups(history))
        )
    _run_stream(job, args)


@_command("table", "logs", "--store", "--load")
def update(spark: SparkSession, args: Namespace) -> None:
    """Merge messages from new log files into an incremental table."""
    table_cls, msg_types = _INCREMENTAL_TABLES[args.table]
    table = table_cls(spark, args.store)
    table.apply(
        args.load,
        with_zone(extract_log_messages(scan_lines(spark, args.logs), msg_types)),
    )
    table.result().show()


@_command("trips", "output")
def load_trips(spark: SparkSession, args: Namespace) -> None:
    """Load trip files as a typed table, imputing missing wait times."""
    logs.load_trips(scan_trips_csv(spark, args.trips), args.output)


@_command("trips", "output", "--day")
def requests_and_pickups(spark: SparkSession, args: Namespace) -> None:
    """Convert one day of trips to request and pickup files."""
    logs.write_requests_and_pickups(
        scan_trips_csv(spark, args.trips), args.day, args.output
    )


@_command("requests", "output", "--step")
def eta_updates(spark: SparkSession, args: Namespace) -> None:
    """Generate ETA update files from request files."""
    lines = logs.scan_part_files(spark, {"request": args.requests})
    logs.write_eta_updates(lines, args.output, args.step)


@_command("output", *_PART_ARGUMENTS)
def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge request, update and pickup files into one ordered log."""
    logs.merge_message_files(_read_part_lines(spark, args), args.output)


@_command("trips", "output", "--day", "--step")
def build_log(spark: SparkSession, args: Namespace) -> None:
    """Build an ordered log directly from one day of trips."""
    logs.build_message_log(
        scan_trips_csv(spark, args.trips), args.day, args.output, args.step
    )


@_command("output", *_PART_ARGUMENTS)
def export_json(spark: SparkSession, args: Namespace) -> None:
    """Convert five-field files to JSON lines."""
    logs.export_json_lines(_read_part_lines(spark, args), args.output)


@_command("logs", "output", "--strict")
def load_log(spark: SparkSession, args: Namespace) -> None:
    """Load log files as a typed table."""
    logs.load_message_log(scan_lines(spark, args.logs), args.output, args.strict)


@_command("logs", "topic", "--commits", "--source", "--positions")
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish log files to a topic, resuming where any previous run on them stopped."""
    if is_kafka(args.topic) and not args.positions:
        raise SystemExit("sending to Kafka needs --positions")
    lines = prepare_raw_lines(scan_numbered_lines(spark, args.logs))
    if is_kafka(args.topic):
        publish_to_kafka(lines, args.topic, args.positions, args.commits, args.source)
    else:
        publish_to_folder(lines, args.topic, commits=args.commits, source=args.source)


@_command("archive", "output")
def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite an hourly archive without duplicates."""
    compact_archive(spark, args.archive, args.output).orderBy("hour_start").show()


@_command("trips", "output", "--until")
def rehearse(spark: SparkSession, args: Namespace) -> None:
    """Run the pipeline end to end on one day of historical trips."""
    simulate_day(scan_trips_csv(spark, args.trips), args.until, args.output).show()


@_command("name", "data_dir", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of tables."""
    result = query_catalog()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _read_part_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    paths = {kind: path for kind in MSG_TYPE_BY_KIND if (path := getattr(args, kind))}
    if not paths:
        raise SystemExit(f"give at least one of {', '.join(_PART_ARGUMENTS)}")
    return logs.scan_part_files(spark, paths)


def _sink(spark: SparkSession, args: Namespace) -> KeyValueSink | None:
    if args.redis and args.serve:
        raise SystemExit(f"give only one of {', '.join(_SINK_ARGUMENTS)}")
    return KeyValueSink.folder(spark, args.serve) if args.serve else args.redis


def _run_stream(job: StreamJob, args: Namespace) -> None:
    records = stream_records(job.spark, args.sources, args.time_zone)
    if args.once:
        job.catch_up(records, args.checkpoint)
        job.result().show()
    else:
        job.start(records, args.checkpoint, args.interval).awaitTermination()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ridewait", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arguments in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    query_docs = (
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in query_catalog().items()
    )
    subparsers.choices["query"].epilog = "\n".join(query_docs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse CLI arguments and run the subcommand in the active or a new Spark session."""
    args = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName("ridewait").config(map=RECOMMENDED_SETTINGS)
    args.run(builder.getOrCreate(), args)
