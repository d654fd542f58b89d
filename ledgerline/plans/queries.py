"""Named queries over a folder of tables.

Each function takes a session and the folder holding the tables
(``quotes``, ``trips``, ``trip_lines``, ``saved_stats``, ``stations``,
``system_specs``, each stored as ``<folder>/<name>.parquet``) and returns a
DataFrame with default parameters.  Jobs that write output put it in a new
folder below the session's checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    analytics, models, network, rebalancing, sketches, specs, stats, trading, trips)
from ledgerline.operators import series as series_ops
from ledgerline.plans import jobs
from ledgerline.session import work_dir
from ledgerline.sources import tables, trip_csv
from ledgerline.streaming import jobs as streams


def _quotes(spark, folder):
    return tables.read_quotes(spark, folder)


def _trips(spark, folder):
    return tables.read_trips(spark, folder)


def _stations(spark, folder):
    return tables.read_stations(spark, folder)


def _saved(spark, folder):
    return tables.read_saved_stats(spark, folder)


def _lines(spark, folder):
    return tables.read_trip_lines(spark, folder)


# Price indicators and signals

def split_ma(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.split_ma(_quotes(spark, folder), 10)


def divisor_table(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.divisor_table(_quotes(spark, folder))


def ordered_preview(spark: SparkSession, folder: str) -> DataFrame:
    return series_ops.ordered_preview(_quotes(spark, folder), 20)


def system_signal(spark: SparkSession, folder: str) -> DataFrame:
    return trading.system_signal(_quotes(spark, folder))


def system_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return trading.system_sweep(_quotes(spark, folder))


def signal_points(spark: SparkSession, folder: str) -> DataFrame:
    return trading.signal_points(_quotes(spark, folder))


def positions(spark: SparkSession, folder: str) -> DataFrame:
    return trading.positions(_quotes(spark, folder))


def position_changes(spark: SparkSession, folder: str) -> DataFrame:
    return trading.position_changes(_quotes(spark, folder))


def trade_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return trading.trade_ledger(_quotes(spark, folder))


# Backtests and reports over them

def backtest_one(spark: SparkSession, folder: str) -> DataFrame:
    return trading.backtest_one(_quotes(spark, folder))


def backtest_all(spark: SparkSession, folder: str) -> DataFrame:
    return trading.backtest(_quotes(spark, folder))


def system_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.system_leaderboard(trading.backtest(_quotes(spark, folder)))


def best_system_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.best_system_per_symbol(trading.backtest(_quotes(spark, folder)))


def open_positions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.open_positions(_quotes(spark, folder))


def drawdown_by_system(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.drawdown_by_system(_quotes(spark, folder))


def walk_forward_selection(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.walk_forward_selection(_quotes(spark, folder))


def buy_and_hold_check(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.buy_and_hold_check(_quotes(spark, folder))


def system_agreement(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.system_agreement(_quotes(spark, folder))


def system_search(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.system_search(_quotes(spark, folder))


def quote_validation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.quote_validation(_quotes(spark, folder))


def quote_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quote rows a backtest job sets aside: a null key, or one of two
    different rows carrying the same (symbol, increment)."""
    return jobs.rejected_quotes(*jobs.screen_quotes(jobs.read_quotes_fixed(spark, tables.table_path(folder, "quotes"))))


def system_spec_validation(spark: SparkSession, folder: str) -> DataFrame:
    return specs.system_spec_validation(tables.read_system_specs(spark, folder))


def backtest_custom_job_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return specs.rejected_specs(tables.read_system_specs(spark, folder))


def backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "backtest_job")
    return jobs.backtest_job(spark, tables.table_path(folder, "quotes"), f"{out}/stats",
                             f"{out}/rejected")


def backtest_custom_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "backtest_custom_job")
    return jobs.backtest_custom_job(spark, tables.table_path(folder, "quotes"),
                                    tables.read_system_specs(spark, folder),
                                    f"{out}/stats", f"{out}/quarantine", f"{out}/rejected")


# Saved stats

def valid_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.valid_stats(_saved(spark, folder))


def stats_report(spark: SparkSession, folder: str) -> DataFrame:
    return stats.stats_report(_saved(spark, folder))


def backtest_question_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.backtest_question_job(spark, tables.table_path(folder, "saved_stats"))


def stats_questions_by_run(spark: SparkSession, folder: str) -> DataFrame:
    return stats.stats_questions_by(_saved(spark, folder), ["run_id", "symbol"])


def max_win_loss_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return stats.max_win_loss_ratio(_saved(spark, folder))


def max_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    return stats.max_grand_total(_saved(spark, folder))


def count_profitable(spark: SparkSession, folder: str) -> DataFrame:
    return stats.count_profitable(_saved(spark, folder))


def count_losing(spark: SparkSession, folder: str) -> DataFrame:
    return stats.count_losing(_saved(spark, folder))


def count_flat(spark: SparkSession, folder: str) -> DataFrame:
    return stats.count_flat(_saved(spark, folder))


def sum_grand_total(spark: SparkSession, folder: str) -> DataFrame:
    return stats.sum_grand_total(_saved(spark, folder))


def avg_total_matching(spark: SparkSession, folder: str) -> DataFrame:
    return stats.avg_total_matching(_saved(spark, folder))


def avg_total(spark: SparkSession, folder: str) -> DataFrame:
    return stats.avg_total(_saved(spark, folder))


def avg_total_not_matching(spark: SparkSession, folder: str) -> DataFrame:
    return stats.avg_total_not_matching(_saved(spark, folder))


# Trips

def longest_trip(spark: SparkSession, folder: str) -> DataFrame:
    return trips.longest_trip(_trips(spark, folder))


def count_from_station(spark: SparkSession, folder: str) -> DataFrame:
    return trips.count_from_station(_trips(spark, folder))


def trips_from_station(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trips_from_station(_trips(spark, folder))


def trip_ids(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_ids(_trips(spark, folder))


def subscriber_types(spark: SparkSession, folder: str) -> DataFrame:
    return trips.subscriber_types(_trips(spark, folder))


def overnight_count(spark: SparkSession, folder: str) -> DataFrame:
    return trips.overnight_count(_trips(spark, folder))


def trip_count(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_count(_trips(spark, folder))


def overnight_fraction(spark: SparkSession, folder: str) -> DataFrame:
    return trips.overnight_fraction(_trips(spark, folder))


def scaled_duration_sum(spark: SparkSession, folder: str) -> DataFrame:
    return trips.scaled_duration_sum(_trips(spark, folder))


def total_duration(spark: SparkSession, folder: str) -> DataFrame:
    return trips.total_duration(_trips(spark, folder))


def scale_duration(spark: SparkSession, folder: str) -> DataFrame:
    return trips.scale_duration(_trips(spark, folder))


def busiest_zip(spark: SparkSession, folder: str) -> DataFrame:
    return trips.busiest_zip(_trips(spark, folder))


def busiest_zip_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return trips.busiest_zip_by_station(_trips(spark, folder))


def trip_start_coords(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_start_coords(_trips(spark, folder), _stations(spark, folder))


def duration_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return trips.duration_by_station(_trips(spark, folder), _stations(spark, folder))


def daily_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    return trips.daily_trip_counts(_trips(spark, folder))


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return trips.hourly_profile(_trips(spark, folder))


def station_usage(spark: SparkSession, folder: str) -> DataFrame:
    return trips.station_usage(_trips(spark, folder), _stations(spark, folder))


def station_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    return trips.station_pair_flows(_trips(spark, folder))


def overnight_by_station(spark: SparkSession, folder: str) -> DataFrame:
    return trips.overnight_by_station(_trips(spark, folder))


def bike_usage(spark: SparkSession, folder: str) -> DataFrame:
    return trips.bike_usage(_trips(spark, folder))


def station_name_audit(spark: SparkSession, folder: str) -> DataFrame:
    return trips.station_name_audit(_trips(spark, folder), _stations(spark, folder))


def dock_need_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return trips.dock_need_by_day(_trips(spark, folder), _stations(spark, folder))


def rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    return rebalancing.rebalancing_plan(_trips(spark, folder), _stations(spark, folder))


def bike_relocations(spark: SparkSession, folder: str) -> DataFrame:
    return trips.bike_relocations(_trips(spark, folder))


def trip_question_job(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_question_job(_trips(spark, folder))


# Trip CSV exports

def trip_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return trip_csv.trip_csv_scan(_lines(spark, folder))


def trip_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    return trip_csv.trip_typed_scan(_lines(spark, folder))


def trip_export_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines the trip ETL sets aside, with file, line number, text and
    reason."""
    rows = trip_csv.export_rows(trip_csv.typed_lines(_lines(spark, folder)))
    return rows.where(rows.reason.isNotNull()).select("file_name", "line_no", "line", "reason")


def trip_etl_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "trip_etl_job")
    return jobs.trip_etl_job(_lines(spark, folder), f"{out}/trips", f"{out}/quarantine")


def trip_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "trip_merge_job")
    return jobs.trip_merge_job(_trips(spark, folder), _lines(spark, folder), f"{out}/trips", f"{out}/quarantine")


def trip_validation(spark: SparkSession, folder: str) -> DataFrame:
    return trips.trip_validation(_trips(spark, folder), _stations(spark, folder))


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_duration_quantiles(_trips(spark, folder))


def approx_distinct_bikes_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_bikes_by_day(_trips(spark, folder))


def approx_top_zips(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_zips(_trips(spark, folder))


def station_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    return network.station_flow_rank(_trips(spark, folder), _stations(spark, folder))


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.trip_duration_model(_trips(spark, folder), _stations(spark, folder))


def station_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.station_demand_forecast(_trips(spark, folder), _stations(spark, folder))


def bikes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    return trips.bikes_in_use(_trips(spark, folder))


def system_weight_fit(spark: SparkSession, folder: str) -> DataFrame:
    return models.system_weight_fit(_quotes(spark, folder))


# Streams over the table files of the folder

def streaming_station_day_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "station_day_counts")
    query = streams.station_day_counts_stream(spark, tables.table_path(folder, "trips"), f"{out}/checkpoint",
                                              f"{out}/counts")
    streams.run_until_caught_up(query)
    return streams.read_station_day_counts(spark, f"{out}/counts")


def trip_etl_streaming_job(spark: SparkSession, folder: str) -> DataFrame:
    out = work_dir(spark, "trip_etl_stream")
    query = streams.trip_etl_stream(spark, tables.table_path(folder, "trip_lines"), f"{out}/checkpoint", f"{out}/trips",
                                    f"{out}/quarantine")
    streams.run_until_caught_up(query)
    return streams.read_trip_etl_output(spark, f"{out}/trips")


def backtest_streaming_job(spark: SparkSession, folder: str) -> DataFrame:
    if _quotes(spark, folder).isEmpty():
        return jobs.screened_backtest(_quotes(spark, folder))
    out = work_dir(spark, "backtest_stream")
    query = streams.symbol_table_stream(spark, tables.table_path(folder, "quotes"), f"{out}/checkpoint", f"{out}/state",
                                        jobs.screened_backtest)
    streams.run_until_caught_up(query)
    return streams.read_symbol_table(spark, f"{out}/state")


def live_positions_stream(spark: SparkSession, folder: str) -> DataFrame:
    if _quotes(spark, folder).isEmpty():
        return analytics.open_positions(_quotes(spark, folder))
    out = work_dir(spark, "positions_stream")
    query = streams.symbol_table_stream(spark, tables.table_path(folder, "quotes"), f"{out}/checkpoint", f"{out}/state",
                                        analytics.open_positions)
    streams.run_until_caught_up(query)
    return streams.read_symbol_table(spark, f"{out}/state")
