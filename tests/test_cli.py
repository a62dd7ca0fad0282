"""End-to-end CLI tests, from the input trip file to the live comparison."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from ridewait.cli import main
from ridewait.sources.files import scan_message_log
from tests.compare import to_sorted_tuples

TRIPS_CSV = """\
trip_id,pickup_datetime,pickup_longitude,pickup_latitude,wait_time
1,2013-01-06 08:03:00,-73.98,40.75,200
2,2013-01-07 08:01:00,-73.98,40.75,125
3,2013-01-07 08:01:30,-73.95,40.78,7
"""


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns stdout without spaces."""
    (tmp_path / "trips.csv").write_text(TRIPS_CSV)

    def run_command(command):
        main(command.replace("~", str(tmp_path)).split())
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_build_log_matches_three_step_pipeline(spark, tmp_path, run):
    run("requests-and-pickups ~/trips.csv ~/ends --day 2013-01-07")
    run("eta-updates ~/ends/request ~/updates")
    run(
        "merge ~/merged --request ~/ends/request --eta ~/updates/eta --pickup ~/ends/pickup"
    )
    run("build-log ~/trips.csv ~/built --day 2013-01-07")
    merged = to_sorted_tuples(scan_message_log(spark, f"{tmp_path}/merged/log"))
    assert len(merged) == 2 + 62 + 2 + 3
    assert merged == to_sorted_tuples(scan_message_log(spark, f"{tmp_path}/built/log"))


def test_live_compares_published_log_with_typical_day(tmp_path, run):
    run("requests-and-pickups ~/trips.csv ~/ends --day 2013-01-06")
    run("export-json ~/exported --pickup ~/ends/pickup")
    run("typical-day ~/exported/json --format json --store ~/typical")
    (tmp_path / "log.csv").write_text("0,1,2013-01-07 08:00:10,-73.98,40.75,240,REQ\n")
    run("publish ~/log.csv ~/topic")

    output = run(
        "live ~/topic --store ~/live --checkpoint ~/a --typical-day ~/typical --once"
    )
    assert "|267|480|1|240.0|240.0|1|180.0|180.0|60.0|worse|" in output
    run("stream archive ~/topic --store ~/landed --checkpoint ~/b --once")
    assert "|2013-01-0708:00:00|1|1|1|0|0|" in run(
        "compact ~/landed/archive ~/compacted"
    )


def test_batch_reruns_and_stream_upsert_into_same_serving_store(tmp_path, run):
    for name, point in [("a", "-73.98,40.75"), ("b", "-73.95,40.78")]:
        lines = (
            f"0,1,2013-01-07 08:00:10,{point},70,{msg_type}\n"
            for msg_type in ("PKP", "ETA")
        )
        (tmp_path / f"{name}.csv").write_text("".join(lines))
        run(f"typical-day ~/{name}.csv --store ~/typical --upsert --serve ~/served")
    run("publish ~/a.csv ~/topic")
    run(
        "stream last-known ~/topic --store ~/known --checkpoint ~/c --serve ~/served --once"
    )
    records = (
        json.loads(path.read_text()) for path in tmp_path.glob("served/hashes/*")
    )
    assert dict(record.values() for record in records) == {
        "60b-479": {"211": "1,60.0,60.0", "267": "1,60.0,60.0"},
        "current": {"267": "1,70.0,70.0"},
    }


def test_update_is_idempotent_for_same_load(tmp_path, run):
    (tmp_path / "log.csv").write_text("0,1,2013-01-07 08:00:10,-73.98,40.75,70,PKP\n")
    for _ in range(2):
        output = run("update typical-day ~/log.csv --store ~/typical --load monday")
        assert "|479|267|1|60.0|60.0|" in output


def test_score_corrects_etas_using_archived_history(tmp_path, run):
    (tmp_path / "log.csv").write_text(
        "0,1,2013-01-07 08:00:00,-73.98,40.75,60,REQ\n1,1,2013-01-07 08:01:30,-73.98,40.75,90,PKP"
    )
    run("publish ~/log.csv ~/topic")
    run("stream archive ~/topic --store ~/past --checkpoint ~/a --once")
    output = run(
        "score corrections ~/past/archive ~/topic --store ~/out --checkpoint ~/b --once"
    )
    assert "|0|1|60.0|90.0|" in output


def test_live_view_bootstraps_from_archive_then_consumes_new_log(tmp_path, run):
    for seq in range(2):
        (tmp_path / f"{seq}.csv").write_text(
            f"{seq},{seq},2013-01-07 08:00:00,-73.98,40.75,60,REQ"
        )
    run("publish ~/0.csv ~/topic")
    run("stream archive ~/topic --store ~/past --checkpoint ~/a --once")
    run("publish ~/1.csv ~/topic")
    output = run(
        "live-from-log ~/past/archive ~/topic --store ~/live --checkpoint ~/b --once"
    )
    assert "|start|267|1|60.0|60.0|1|" in output and "|end|267|2|60.0|60.0|1|" in output


def test_rehearse_compares_live_view_with_previous_days(run):
    output = run("rehearse ~/trips.csv ~/rehearsal --until 2013-01-07T08:00:00")
    assert "|267|1|61.0|61.0|180.0|" in output


def test_query_writes_result_to_output_path(tmp_path, data_dirs, run):
    run(f"query row_counts {data_dirs['rough']} --output ~/counts")
    assert pq.read_table(tmp_path / "counts").num_rows == 4


def test_merge_requires_at_least_one_input(run):
    with pytest.raises(SystemExit, match="--request"):
        run("merge ~/merged")


def test_typical_day_fails_on_missing_archive_path(run):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("typical-day ~/nowhere --format archive --store ~/typical")


def test_live_comparison_requires_stored_typical_day(run):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run("live ~ --store ~/live --checkpoint ~/a --typical-day ~/nowhere --once")
