"""End-to-end batch jobs: read, check, compute, write.

Each job reads its input with a fixed schema, sets aside rows it cannot use
(with a reason) instead of failing or dropping them silently, writes its
result with overwrite semantics so a rerun replaces the earlier output, and
returns the written table read back.  Input is read and checked once: good and
rejected rows are written together and told apart by a partition column.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.systems import System
from ledgerline.operators import series, stats, trading, trips
from ledgerline.operators.specs import BLOCK_SYSTEMS, catalogue_blocks, validate_specs
from ledgerline.session import work_dir
from ledgerline.sources import tables, trip_csv
from ledgerline.sources.csv_files import BAD_LINE, read_csv_table


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def split_table(rows: DataFrame, rejected: Column, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``rows`` once and return the good and the rejected ones.

    They lie in the partitions ``rejected=false`` and ``rejected=true`` of
    ``path``, so reading one part never touches the other."""
    rows = rows.withColumn("rejected", F.coalesce(rejected, F.lit(False)))
    rows.write.mode("overwrite").partitionBy("rejected").parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table.where(~F.col("rejected")).drop("rejected"), table.where("rejected").drop("rejected")


def read_quotes_fixed(spark: SparkSession, path: str) -> DataFrame:
    """Quotes read with the fixed schema (symbol, increment, price, zero)."""
    return spark.read.schema(tables.QUOTES_SCHEMA).parquet(path)


def screen_quotes(quotes: DataFrame, bucket_bits: int = series.DEFAULT_BUCKET_BITS
                  ) -> tuple[DataFrame, DataFrame]:
    """Numbered quotes with a ``reason`` where they are unusable, and the rows
    without a key.

    Unusable are all versions of a (symbol, increment) pair that carries two
    different rows; exact copies are no conflict.  Rows whose symbol or
    increment is null cannot be numbered and are returned as they came."""
    keyed = F.col("symbol").isNotNull() & F.col("increment").isNotNull()
    distinct = series.distinct_quotes(quotes.where(keyed), bucket_bits)
    return (series.number_distinct(series.flag_conflicts(distinct)),
            quotes.where(~keyed).withColumn("reason", F.lit("null_key")))


def rejected_quotes(numbered: DataFrame, no_key: DataFrame) -> DataFrame:
    """Unusable rows of both results of ``screen_quotes``, with the reason."""
    conflicts = numbered.where(F.col("reason").isNotNull())
    return no_key.unionByName(conflicts.select(*tables.QUOTES_SCHEMA.names, "reason"))


def usable_quotes(quotes: DataFrame, rejected_path: str) -> DataFrame:
    """Usable quotes, numbered and stored once for all steps that follow.
    Unusable ones go to ``rejected_path``."""
    numbered, no_key = screen_quotes(quotes)
    # A good row needs no copy of its price: the steps use its cents.
    numbered = numbered.withColumn("price", F.when(F.col("reason").isNotNull(), F.col("price")))
    good, bad = split_table(numbered, F.col("reason").isNotNull(),
                            work_dir(quotes.sparkSession, "numbered-quotes"))
    write_table(rejected_quotes(bad, no_key), rejected_path)
    return good.drop("reason", "price")


def backtest_job(spark: SparkSession, quotes_path: str, output_path: str, rejected_path: str,
                 signals: Sequence[System] | None = None, **kw) -> DataFrame:
    """Read daily closes, score every signal per symbol, write the stats."""
    numbered = usable_quotes(read_quotes_fixed(spark, quotes_path), rejected_path)
    return write_table(trading.backtest_numbered(numbered, signals, **kw), output_path)


def read_csv_rows(spark: SparkSession, path: str, schema: StructType, rejected_path: str) -> DataFrame:
    """Rows of the CSV files below ``path``; unreadable lines go to ``rejected_path``."""
    good, bad = split_table(read_csv_table(spark, path, schema), F.col(BAD_LINE).isNotNull(),
                            work_dir(spark, "csv-rows"))
    write_table(bad.select(F.col(BAD_LINE).alias("line"), *schema.names), rejected_path)
    return good.drop(BAD_LINE)


def backtest_csv_job(spark: SparkSession, csv_path: str, output_path: str, rejected_path: str,
                     signals: Sequence[System] | None = None, **kw) -> DataFrame:
    """``backtest_job`` over price CSV files, columns bound by header name.

    ``rejected_path`` gets two tables: ``lines`` that could not be read and
    unusable ``quotes``."""
    quotes = read_csv_rows(spark, csv_path, tables.QUOTES_SCHEMA, f"{rejected_path}/lines")
    numbered = usable_quotes(quotes, f"{rejected_path}/quotes")
    return write_table(trading.backtest_numbered(numbered, signals, **kw), output_path)


def backtest_custom_job(spark: SparkSession, quotes_path: str, specs: DataFrame,
                        output_path: str, quarantine_path: str, rejected_path: str,
                        block: int = BLOCK_SYSTEMS, **kw) -> DataFrame:
    """Backtest a user catalogue of any size, ``block`` systems at a time.

    Invalid specs go to quarantine with their spec_id and reason, unusable
    quote rows to ``rejected_path``."""
    checked = validate_specs(specs)
    write_table(checked.where(~F.col("valid")).select("spec_id", "reason"), quarantine_path)
    numbered = usable_quotes(read_quotes_fixed(spark, quotes_path), rejected_path)
    mode = "overwrite"
    for systems in catalogue_blocks(checked, block):
        trading.backtest_numbered(numbered, systems, **kw).write.mode(mode).parquet(output_path)
        mode = "append"
    if mode == "overwrite":
        write_table(spark.createDataFrame([], tables.STATS_SCHEMA), output_path)
    return spark.read.schema(tables.STATS_SCHEMA).parquet(output_path)


def screened_backtest(quotes: DataFrame) -> DataFrame:
    """Stats of every signal over the usable rows of ``quotes``."""
    return trading.backtest_numbered(screen_quotes(quotes)[0].where(F.col("reason").isNull()))


def read_stats_files(spark: SparkSession, path: str) -> DataFrame:
    """Saved stats files read with their fixed schema."""
    return spark.read.schema(tables.SAVED_STATS_SCHEMA).parquet(path)


def backtest_question_job(spark: SparkSession, stats_path: str, token: str = stats.DEFAULT_TOKEN):
    """The nine stats questions over saved stats files, in one row."""
    return stats.stats_questions(read_stats_files(spark, stats_path), token)


def trip_etl_job(lines: DataFrame, output_path: str, quarantine_path: str,
                 factor: int = 2) -> DataFrame:
    """Raw trip CSV lines → validated rows with durations multiplied by
    ``factor``, in export column order, written as Parquet.  Invalid lines
    go to quarantine with file_name, line_no, line and reason.

    The trips are the partition ``rejected=false`` of ``output_path``."""
    rows = trip_csv.export_rows(trip_csv.typed_lines(lines), factor)
    rejected = F.col("reason").isNotNull()
    # A good row needs no copy of its line.
    source = [F.when(rejected, F.col(c)).alias(c) for c in tables.TRIP_LINES_SCHEMA.names]
    good, bad = split_table(rows.select(*tables.EXPORT_ORDER, *source, "reason"), rejected, output_path)
    write_table(bad.select(*tables.TRIP_LINES_SCHEMA.names, "reason"), quarantine_path)
    return good.select(*tables.EXPORT_ORDER)


def trip_enrich_job(spark: SparkSession, trips_path: str, stations_path: str, output_path: str,
                    rejected_path: str) -> DataFrame:
    """Trip and station CSV files → one table of trips with station names,
    towns and distance.  Unreadable lines go to ``rejected_path``, in a table
    for each of the two inputs."""
    rides = read_csv_rows(spark, trips_path, tables.TRIPS_SCHEMA, f"{rejected_path}/trips")
    stations = read_csv_rows(spark, stations_path, tables.STATIONS_SCHEMA, f"{rejected_path}/stations")
    return write_table(trips.with_stations(rides, stations), output_path)


def trip_merge_job(stored: DataFrame, lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Merge new export lines into the stored trips and write the result.

    Lines that are invalid or lack a trip_id go to quarantine with file_name,
    line_no, line and reason.  ``output_path`` must not be the folder that
    ``stored`` is read from."""
    typed = trip_csv.typed_lines(lines)
    typed = typed.withColumn("reason", F.when(F.col("reason").isNull() & F.col("trip_id").isNull(), "no_trip_id")
                             .otherwise(F.col("reason")))
    good, bad = split_table(typed, F.col("reason").isNotNull(), work_dir(lines.sparkSession, "typed-lines"))
    write_table(bad.select(*tables.TRIP_LINES_SCHEMA.names, "reason"), quarantine_path)
    return write_table(trips.merge_trips(stored, good), output_path)
