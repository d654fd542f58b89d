"""Structured Streaming jobs.

Files landing in a folder are read as a stream with a fixed schema.  Every
job keeps its progress in a checkpoint folder, so a restarted query resumes
with the next unprocessed file, and every sink write is keyed by the
micro-batch id and replaces an earlier attempt of the same batch, so a
batch that is retried after a failure is neither lost nor counted twice.

* ``station_day_counts_stream``: trip counts per (start terminal, day).  A
  streaming aggregation without a watermark, so late trips are always
  counted; each batch appends the groups it changed, and readers take the
  latest version of each group.
* ``trip_etl_stream``: the trip CSV ETL applied to each batch of export
  files (a file arrives whole, so its header is in the same batch).
* ``symbol_table_stream``: a result maintained per symbol, such as the
  backtest stats or the open positions.  A late quote changes every later
  trade of its symbol, so each batch is appended to a history table
  partitioned by a hash bucket of the symbol, and the buckets the batch
  touched are recomputed from their full history and replaced.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerline.operators.trips import ride_date
from ledgerline.sources import tables, trip_csv


def read_stream(spark: SparkSession, folder: str, schema: StructType,
                file_glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` (matching ``file_glob``) as a stream.

    ``folder`` may also be a table kept as one file; a stream reads only
    folders, so that file's folder is watched for its name.
    """
    parent, _, name = folder.rstrip("/").rpartition("/")
    files = spark.read.schema(schema).option("pathGlobFilter", file_glob).parquet(folder).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}"):
        folder, file_glob = parent, name
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _batch_path(folder: str, batch_id: int) -> str:
    return f"{folder}/batch_id={int(batch_id)}"


def _start(df: DataFrame, fn, checkpoint: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).foreachBatch(fn).option(
        "checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# Live trip counts per terminal and day

def station_day_counts_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                              file_glob: str = "*.parquet", available_now: bool = True,
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    trips = read_stream(spark, source, tables.TRIPS_SCHEMA, file_glob, max_files_per_trigger)
    keyed = trips.select("start_terminal", ride_date().alias("ride_date"), "duration").where(
        F.col("start_terminal").isNotNull() & F.col("ride_date").isNotNull())
    counts = keyed.groupBy("start_terminal", "ride_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("total_duration"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(output, batch_id))

    return _start(counts, write, checkpoint, available_now, "update")


def read_station_day_counts(spark: SparkSession, output: str) -> DataFrame:
    """Current counts: the latest written version of each group."""
    versions = spark.read.parquet(output)
    latest = F.max_by(F.struct("trips", "total_duration"), F.col("batch_id"))
    return versions.groupBy("start_terminal", "ride_date").agg(latest.alias("v")).select(
        "start_terminal", "ride_date", F.col("v.trips").alias("trips"),
        F.col("v.total_duration").alias("total_duration"))


# Trip ETL over landing export files

def trip_etl_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                    quarantine: str, factor: int = 2, file_glob: str = "*.parquet",
                    available_now: bool = True,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    lines = read_stream(spark, source, tables.TRIP_LINES_SCHEMA, file_glob, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = trip_csv.export_rows(trip_csv.typed_lines(batch), factor).persist()
        try:
            (rows.where(F.col("reason").isNotNull())
             .select("file_name", "line_no", "line", "reason")
             .write.mode("overwrite").parquet(_batch_path(quarantine, batch_id)))
            (rows.where(F.col("reason").isNull()).select(*tables.EXPORT_ORDER)
             .write.mode("overwrite").parquet(_batch_path(output, batch_id)))
        finally:
            rows.unpersist()

    return _start(lines, write, checkpoint, available_now)


def read_trip_etl_output(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output).select(*tables.EXPORT_ORDER)


# Per-symbol results kept current over a quote stream

def symbol_table_stream(spark: SparkSession, source: str, checkpoint: str, state: str,
                        compute: Callable[[DataFrame], DataFrame], buckets: int = 64,
                        file_glob: str = "*.parquet", available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Maintain ``compute(quotes)`` (a result with a ``symbol`` column) over
    all quotes seen so far.  ``state`` holds ``history`` and ``results``,
    both partitioned by ``bucket`` = hash of the symbol modulo ``buckets``."""
    quotes = read_stream(spark, source, tables.QUOTES_SCHEMA, file_glob, max_files_per_trigger)
    bucket_of = F.pmod(F.xxhash64("symbol"), F.lit(int(buckets))).cast("int")
    history, results = f"{state}/history", f"{state}/results"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("bucket", bucket_of)
        rows.write.mode("overwrite").partitionBy("bucket").parquet(
            _batch_path(history, batch_id))
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        if not touched:
            return
        seen = spark.read.parquet(history).where(F.col("bucket").isin(touched))
        result = compute(seen.select("symbol", "increment", "price", "zero"))
        (result.withColumn("bucket", bucket_of).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(results))

    return _start(quotes, write, checkpoint, available_now)


def read_symbol_table(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/results").drop("bucket")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process every landed file."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
