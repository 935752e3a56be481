"""Intermediate tables that cut a job's lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from blotter.session import new_run_dir


ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """Write `df` to a new folder beside the session's checkpoints and read it back: later steps
    then neither repeat its work nor depend on the executors that did it.

    `batch_bytes` is about how much a Python worker gets at once meanwhile, if not what the session
    says: Spark holds several copies of such a batch on its way there."""
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    if batch_bytes is None:
        df.write.parquet(path)
    else:
        usual = spark.conf.get(ARROW_BATCH_BYTES)
        spark.conf.set(ARROW_BATCH_BYTES, str(batch_bytes))
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(ARROW_BATCH_BYTES, usual)
    return spark.read.schema(df.schema).parquet(path)
