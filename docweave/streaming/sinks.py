"""Sinks for streaming results that stay exactly-once across restarts."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docweave.plans.store import path_is_missing


def _trigger(writer, trigger: str | None):
    """``None`` processes what is there and stops; otherwise a processing-time period."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def append_to_parquet(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = None,
                      name: str | None = None) -> StreamingQuery:
    """Append rows to a Parquet folder; the file sink's log makes it exactly-once."""
    w = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return _trigger(w.outputMode("append"), trigger).start()


def upsert_batches(stream: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Write each trigger's updated aggregate rows under ``out/batch=<id>``.

    A replayed batch overwrites its own folder, so the latest version of each
    key is always the row of the highest batch id (see :func:`read_latest`).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    w = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(w, trigger).start()


def read_latest(spark: SparkSession, out: str, key: list[str], schema: str) -> DataFrame:
    """The newest row per ``key`` across the batch folders written by :func:`upsert_batches`."""
    try:
        rows = spark.read.schema(schema + ", batch bigint").parquet(out)
    except AnalysisException as e:
        if not path_is_missing(e):
            raise
        return spark.createDataFrame([], schema)
    w = Window.partitionBy(*key).orderBy(F.desc("batch"))
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch")
