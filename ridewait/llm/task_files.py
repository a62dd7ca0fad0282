"""Read and write binary files directly from tasks, on any filesystem that Arrow supports.

Each task attempt writes uniquely named files and returns the names as rows. Spark commits the rows
of one attempt per task as the folder's *manifest*, and readers open only the files listed there.
Output from failed or speculative attempts is therefore never read, and no data file is renamed.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewait.sources.folders import FileSystem


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` with its URI scheme so that it resolves identically on every node."""
    return FileSystem(spark, path).qualified(path)


def create_file(folder: str, file_index: int, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a file and return its name and stream. Names sort by partition, then ``file_index``."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    name = f"{TaskContext.get().partitionId():07}-{file_index:07}-{uuid.uuid4().hex}{suffix}"
    return name, fs.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = _resolve_filesystem(path)
    return fs.open_input_file(fs_path)


def write_manifest(manifest_df: DataFrame, folder: str) -> None:
    """Commit a folder by writing its file manifest. Fails if it is already committed."""
    manifest_df.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's committed manifest and add the full ``path`` of each ``file``."""
    folder = qualify_path(spark, folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    return manifest_df.withColumn("path", F.concat(F.lit(f"{folder}/"), "file"))


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Convert a Hadoop path, which is not percent-encoded, to an Arrow filesystem and path."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip(
            "/"
        )
    return pyarrow.fs.FileSystem.from_uri(
        quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    )
