"""Indicators, signals and backtests: a hand-checked example, DuckDB
statements of the results over the test tables, and scaling laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck, duck_rows, rows_of
from ledgerline.functions.split_ma import divisors_of, replay_weights, warmup_weights
from ledgerline.functions.systems import (
    DIVISOR_LENGTHS, default_signals, default_systems, make_system, raw_divisor, system_name)
from ledgerline.operators import analytics, series, trading
from ledgerline.operators import backtest_sql as sql
from ledgerline.sources.tables import QUOTES_SCHEMA, read_quotes

# Small chunks and buckets force every cross-chunk path on small tables.
TINY = dict(bucket_bits=4, chunk_rows=24)

EXAMPLE_PRICES = [10, 12, 11, 11, 15, 14, 9, 9, 13, 16, 12, 14]


def example_quotes(spark, prices=EXAMPLE_PRICES, symbol="X"):
    rows = [(symbol, i + 1, float(p), 0) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, QUOTES_SCHEMA)


def test_catalogue_counts():
    assert len(default_systems()) == 134
    signals = default_signals()
    assert len(signals) == 144
    assert sum("20" in s.name for s in signals) == 32
    assert system_name([2], [4]) == "2_vs_4_"
    assert system_name([2, 4], []) == "2_4_"
    assert system_name([], [4]) == "vs_4_"


def test_replay_weights_rule():
    assert replay_weights(4, 3) == {0: 1, 2: -1}
    assert replay_weights(4, 2) == {}
    with pytest.raises(ValueError):
        make_system([3], [])


@pytest.mark.parametrize("kw", [{}, dict(bucket_bits=1, chunk_rows=5)])
def test_worked_example(spark, kw):
    q = example_quotes(spark)
    sigs = [raw_divisor(2), raw_divisor(4), raw_divisor(6), make_system([2, 4], []),
            make_system([2], [4]), make_system([4], [2])]
    got = {r.system: (r.win_count, r.loss_count, r.tie_count, r.grand_total)
           for r in trading.backtest(q, sigs, **kw).collect()}
    assert got == {"2": (4, 1, 2, 10.0), "4": (0, 3, 1, -10.0), "6": (0, 2, 1, -8.0),
                   "2_4_": (1, 2, 1, -4.0), "2_vs_4_": (5, 0, 2, 18.0),
                   "4_vs_2_": (4, 3, 1, -6.0)}


def test_worked_example_divisors(spark):
    d = series.divisor_table(example_quotes(spark)).orderBy("increment").collect()
    assert [r.d4 for r in d] == [0, 0, 1, 0, 3, 7, -3, -11, -1, 11, 6, -3]
    assert [r.d6 for r in d] == [0, 0, 0, 1, 4, 7, 4, -5, -9, 0, 9, 11]
    zero = series.divisor_table(example_quotes(spark), warmup="zero").orderBy("increment").collect()
    assert [r.d6 for r in zero][:5] == [0, 0, 0, 0, 0]


def test_ledger_of_example(spark):
    led = trading.trade_ledger(example_quotes(spark), [2], [], bucket_bits=1, chunk_rows=3)
    got = [(r.increment, r.prev_position, r.position, r.entry_price, r.profit, r.outcome)
           for r in led.orderBy("increment").collect()]
    assert got == [(1, 0, 1, None, 0.0, "tie"), (3, 1, -1, 10.0, 1.0, "win"),
                   (4, -1, 1, 11.0, 0.0, "tie"), (6, 1, -1, 11.0, 3.0, "win"),
                   (8, -1, 1, 14.0, 5.0, "win"), (11, 1, -1, 9.0, 3.0, "win"),
                   (12, -1, 1, 12.0, -2.0, "loss")]


def test_odd_rows(spark):
    """Repeated rows, null and NaN prices, gaps, late rows and two series."""
    rows = [("A", 5, 10.0, 0), ("A", 1, 11.0, 0), ("A", 2, None, 0), ("A", 2, None, 0),
            ("A", 3, float("nan"), 0), ("A", 9, 12.5, 0), ("A", 4, 9.0, 0), ("A", 9, 12.5, 0),
            ("B", 1, 3.0, 0), ("C", 1, None, 0)]
    q = spark.createDataFrame(rows, QUOTES_SCHEMA)
    div = series.divisor_table(q)
    assert div.count() == 8
    got = {(r.symbol, r.increment): r.d2 for r in div.collect()}
    # null and NaN count as 0 inside sums: d2 at 3 is 0 - 0, at 4 is 9 - 0
    assert got[("A", 3)] == 0.0 and got[("A", 4)] == 9.0 and got[("A", 5)] == 1.0
    stats = trading.backtest(q).collect()
    assert {r.symbol for r in stats} == {"A", "B"}
    assert len(stats) == 2 * 144


def _compare(spark, folder, spark_df, oracle, digits=6):
    assert_same(rows_of(spark_df, digits=digits), duck_rows(duck(folder), oracle, digits))


@pytest.mark.parametrize("kw", [{}, TINY])
def test_divisor_table_matches_sql(spark, sf001, kw):
    q = read_quotes(spark, sf001)
    _compare(spark, sf001, series.divisor_table(q, **kw), sql.DIVISOR_TABLE_SQL)


def test_split_ma_matches_sql(spark, sf0001):
    q = read_quotes(spark, sf0001)
    _compare(spark, sf0001, series.split_ma(q, 10, **TINY), sql.SPLIT_MA_10_SQL)


def test_ordered_preview_matches_sql(spark, sf001):
    q = read_quotes(spark, sf001)
    _compare(spark, sf001, series.ordered_preview(q, 20), sql.ORDERED_PREVIEW_20_SQL)


def test_single_system_rows_match_sql(spark, sf0001):
    q = read_quotes(spark, sf0001)
    _compare(spark, sf0001, trading.system_signal(q, **TINY), sql.SYSTEM_SIGNAL_2_VS_4_SQL)
    _compare(spark, sf0001, trading.positions(q, **TINY), sql.POSITIONS_2_VS_4_SQL)
    _compare(spark, sf0001, trading.position_changes(q, **TINY), sql.POSITION_CHANGES_2_VS_4_SQL)
    _compare(spark, sf0001, trading.trade_ledger(q, **TINY), sql.TRADE_LEDGER_2_VS_4_SQL)
    _compare(spark, sf0001, trading.backtest_one(q, **TINY), sql.BACKTEST_ONE_2_VS_4_SQL)


def test_sweep_and_points_match_sql(spark, sf0001):
    q = read_quotes(spark, sf0001)
    _compare(spark, sf0001, trading.system_sweep(q), sql.SYSTEM_SWEEP_SQL)
    _compare(spark, sf0001, trading.signal_points(q, **TINY), sql.SIGNAL_POINTS_SQL)


@pytest.mark.parametrize("kw", [{}, TINY])
def test_backtest_all_matches_sql(spark, sf0001, kw):
    q = read_quotes(spark, sf0001)
    bt = trading.backtest(q, **kw)
    _compare(spark, sf0001, bt, sql.BACKTEST_ALL_SQL)
    per_symbol = bt.groupBy("symbol").count().collect()
    assert all(r["count"] == 144 for r in per_symbol)


def test_backtest_all_sf001(spark, sf001):
    q = read_quotes(spark, sf001)
    _compare(spark, sf001, trading.backtest(q), sql.BACKTEST_ALL_SQL)


def test_reports_match_sql(spark, sf0001):
    q = read_quotes(spark, sf0001)
    bt = trading.backtest(q)
    _compare(spark, sf0001, analytics.system_leaderboard(bt), sql.SYSTEM_LEADERBOARD_SQL)
    _compare(spark, sf0001, analytics.best_system_per_symbol(bt), sql.BEST_SYSTEM_PER_SYMBOL_SQL)
    _compare(spark, sf0001, analytics.open_positions(q, **TINY), sql.OPEN_POSITIONS_SQL)
    _compare(spark, sf0001, analytics.drawdown_by_system(q, **TINY), sql.DRAWDOWN_BY_SYSTEM_SQL)
    _compare(spark, sf0001, analytics.walk_forward_selection(q, 250, **TINY),
             sql.WALK_FORWARD_250_SQL)


def test_quote_validation_matches_sql(spark, sf001):
    q = read_quotes(spark, sf001)
    _compare(spark, sf001, analytics.quote_validation(q), sql.QUOTE_VALIDATION_SQL)


@pytest.mark.parametrize("within", ["0", "CAST((t - 1) div 10 AS INT)"])
def test_chunk_trades_equal_the_trades_row_by_row(spark, within):
    rows = [(f"S{k}", i, None if i % 17 == k else float((i * i * (k + 3)) % 97), None if i % 13 == 0 else k)
            for k in range(3) for i in range(1, 90)]
    q = spark.createDataFrame(rows, QUOTES_SCHEMA)
    signals = [raw_divisor(2), raw_divisor(20), make_system([2], [4]), make_system([2, 4], [])]
    lengths = trading.used_lengths(signals)
    changes = trading.change_rows(trading.signal_rows(q, signals, **TINY)).withColumn("within", F.expr(within))
    want = trading.chunk_partials(changes, "within").drop("pending_t")
    got = trading.chunk_trades(series.series_divisors(q, lengths, **TINY), signals, TINY["chunk_rows"], within)
    assert_same(rows_of(got, want.columns), rows_of(want))


def gapped_quotes(spark):
    """Series with missing prices, some over a whole window, and a repeated row."""
    rows = [(f"S{k}", 2 * i, None if i % 7 == k or 40 < i < 40 + 12 * k else float((i * i * (k + 3)) % 97), 0)
            for k in range(3) for i in range(1, 120)]
    return spark.createDataFrame(rows + rows[5:6], QUOTES_SCHEMA)


@pytest.mark.parametrize("warmup", ["replay", "zero"])
def test_divisors_of_a_stretch_equal_the_divisor_table(spark, warmup):
    rows = series.series_divisors(gapped_quotes(spark), warmup=warmup).where("traded").orderBy("symbol", "r").toPandas()
    for _, x in rows.groupby("symbol"):
        r, cents = x["r"].to_numpy(), x["cents"].to_numpy()
        got = divisors_of(r, cents, DIVISOR_LENGTHS, warmup_weights(DIVISOR_LENGTHS, warmup))
        assert (got.T == x[[f"d{n}" for n in DIVISOR_LENGTHS]].to_numpy()).all()


def test_backtests_move_prices_and_no_divisors(spark, capsys):
    q = gapped_quotes(spark)
    trading.backtest(q).explain()
    plan = capsys.readouterr().out
    assert "cents" in plan and "d20" not in plan
    assert_same(rows_of(trading.backtest(q, **TINY)), rows_of(trading.backtest(q)))


def test_signals_of_like_size_share_a_file(spark):
    rows = [(f"{kind}{k}", i, 100.0 + step * (i * (1 + k % 6) % 7), 0)
            for kind, step in (("quiet", 0.01), ("wild", 10.0)) for k in range(20) for i in range(1, 60)]
    points = trading.signal_points(spark.createDataFrame(rows, QUOTES_SCHEMA))
    kinds = (points.where("increment > 40").groupBy(F.spark_partition_id().alias("file"))
             .agg(F.countDistinct(F.substring("symbol", 1, 4)).alias("kinds")).collect())
    assert len(kinds) > 3 and sum(r.kinds > 1 for r in kinds) <= 1


def test_price_shift_and_scale_laws(spark, sf0001):
    # A missing price counts as 0 inside the sums and does not move with the
    # others, so the laws hold for series without missing prices.
    q = read_quotes(spark, sf0001).where(series.traded_flag(F.col("price")))
    base = {(r.symbol, r.system): (r.win_count, r.loss_count, r.tie_count, r.grand_total)
            for r in trading.backtest(q).collect()}
    shifted = q.withColumn("price", F.col("price") + F.lit(7.25))
    scaled = q.withColumn("price", F.col("price") * F.lit(3.0))
    for r in trading.backtest(shifted).collect():
        assert base[(r.symbol, r.system)][:3] == (r.win_count, r.loss_count, r.tie_count)
        assert abs(base[(r.symbol, r.system)][3] - r.grand_total) < 1e-6
    for r in trading.backtest(scaled).collect():
        assert base[(r.symbol, r.system)][:3] == (r.win_count, r.loss_count, r.tie_count)
        assert abs(3 * base[(r.symbol, r.system)][3] - r.grand_total) < 1e-6
