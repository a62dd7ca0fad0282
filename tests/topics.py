"""File-backed topics for streaming tests."""

from pathlib import Path

from ridewait.schemas import TOPIC_RECORDS_SCHEMA
from ridewait.sources.topic import stream_records
from tests.samples import parse_ts, table


class Topic:
    """A topic directory and the checkpoint location of the job that consumes it."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder / "topic"
        self.sent = 0
        self.checkpoint = folder / "checkpoint"
        self.folder.mkdir(parents=True)

    def add(self, records):
        records.write.mode("append").parquet(str(self.folder))

    def send(self, *payloads, time="08:00:00", shard=0):
        numbered_payloads = enumerate(payloads, self.sent)
        records = [
            (record_no, shard, parse_ts(f"2013-01-07 {time}"), payload)
            for record_no, payload in numbered_payloads
        ]
        self.add(table(self.spark, TOPIC_RECORDS_SCHEMA, records).coalesce(1))
        self.sent += len(payloads)

    def feed(self, job):
        job.catch_up(
            stream_records(self.spark, [str(self.folder)]), str(self.checkpoint)
        )
        return job.result()

    def forget_commit(self, batch_id):
        """Delete a batch's checkpoint commit to simulate a crash right after its last write."""
        for filename in (f"{batch_id}", f".{batch_id}.crc"):
            (self.checkpoint / "commits" / filename).unlink()


def message(ride_id, msg_type, point, wait, time="08:00:00"):
    return f"0,{ride_id},2013-01-07 {time},{point[0]},{point[1]},{wait},{msg_type}\n"
