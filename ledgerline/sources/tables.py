"""Table schemas and readers for the price, stats and trip tables.

Readers take a folder or file path; nothing here names a particular
location.  Every reader binds columns by name with a fixed schema, so a file
with extra or reordered columns still loads, and a missing column is an
error rather than a silent shift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUOTES_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("increment", T.LongType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("zero", T.IntegerType()),
])

TRIP_COLUMNS = ("trip_id", "duration", "start_date", "start_station", "start_terminal",
                "end_date", "end_station", "end_terminal", "bike_number",
                "subscriber_type", "zip_code")

TRIPS_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()),
    T.StructField("duration", T.LongType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("start_station", T.StringType()),
    T.StructField("start_terminal", T.IntegerType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("end_station", T.StringType()),
    T.StructField("end_terminal", T.IntegerType()),
    T.StructField("bike_number", T.IntegerType()),
    T.StructField("subscriber_type", T.StringType()),
    T.StructField("zip_code", T.StringType()),
])

# Column order of the trip export written by the ETL job.
EXPORT_ORDER = ("end_terminal", "start_date", "subscriber_type", "start_terminal",
                "end_station", "trip_id", "duration", "bike_number", "end_date",
                "start_station", "zip_code")

STATIONS_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("dockcount", T.IntegerType()),
    T.StructField("landmark", T.StringType()),
    T.StructField("installation", T.StringType()),
])

# A stats file as written by a backtest run (camel-case names, int counts).
SAVED_STATS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("colName", T.StringType()),
    T.StructField("positionPrice", T.DoubleType()),
    T.StructField("lastPosition", T.IntegerType()),
    T.StructField("winCount", T.IntegerType()),
    T.StructField("lossCount", T.IntegerType()),
    T.StructField("tieCount", T.IntegerType()),
    T.StructField("grandTotal", T.DoubleType()),
])

SYSTEM_SPECS_SCHEMA = T.StructType([
    T.StructField("spec_id", T.LongType()),
    T.StructField("team_a", T.ArrayType(T.IntegerType())),
    T.StructField("team_b", T.ArrayType(T.IntegerType())),
])

TRIP_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Stats table written by the backtest jobs (snake-case, long counts).
STATS_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("system", T.StringType()),
    T.StructField("position_price", T.DoubleType()),
    T.StructField("last_position", T.IntegerType()),
    T.StructField("win_count", T.LongType()),
    T.StructField("loss_count", T.LongType()),
    T.StructField("tie_count", T.LongType()),
    T.StructField("grand_total", T.DoubleType()),
])


def bind(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and bind it to ``schema`` by column name."""
    return bind(spark.read.parquet(path), schema)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "quotes"), QUOTES_SCHEMA)


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "trips"), TRIPS_SCHEMA)


def read_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "stations"), STATIONS_SCHEMA)


def read_saved_stats(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "saved_stats"), SAVED_STATS_SCHEMA)


def read_system_specs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "system_specs"), SYSTEM_SPECS_SCHEMA)


def read_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "trip_lines"), TRIP_LINES_SCHEMA)
