"""Streaming sources of raw report files."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter import schemas as S
from blotter.sources.raw import check_files

FILE = "_file"
# The ids that `batch_name` gives.
BATCH_NAMES = "^s[0-9]{10}$"


def raw_stream(spark: SparkSession, paths: list[str],
               max_files_per_trigger: int | None = None,
               max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Raw report files under `paths` (folders or glob patterns) as one stream, read with the
    declared schema; column `_file` names the file of each row. Files are taken oldest first, up to
    one of the two limits per micro-batch."""
    def one(path: str) -> DataFrame:
        reader = spark.readStream.schema(S.RAW_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_bytes_per_trigger:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        return reader.parquet(path).withColumn(FILE, F.col("_metadata.file_path"))
    return reduce(DataFrame.unionByName, [one(p) for p in paths])


def bytes_per_batch(spark: SparkSession, paths: list[str], batches: int = 3) -> int:
    """The limit by which a stream takes the files now under `paths` in about so many micro-batches.

    Every micro-batch has a fixed cost and looks its reports up in all that is stored. To catch up on a backlog
    in batches that grow with it therefore takes time in proportion, however many files it has. Only the
    file listing is read.
    """
    size = spark.read.format("binaryFile").load(paths).agg(F.sum("length")).first()[0]
    return (size or 0) // batches + 1


def checked(batch: DataFrame) -> DataFrame:
    """The reports of a micro-batch, after checking the columns that its files really hold. The
    stream itself reads a renamed column as NULLs."""
    files = [unquote(r[0]) for r in batch.select(FILE).distinct().collect()]
    if files:
        check_files(batch.sparkSession, files, S.RAW_SCHEMA, "micro-batch")
    return batch.drop(FILE)


def batch_name(epoch_id: int) -> str:
    """Load-folder id of a micro-batch; zero-padded so folders sort in arrival order."""
    return f"s{epoch_id:010d}"
