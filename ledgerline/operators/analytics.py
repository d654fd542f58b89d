"""Reports over the trades of many signals: rankings, open positions,
drawdowns and walk-forward selection, plus a quote quality report.

All of them start from the per-chunk trade rows of ``trading`` and reduce
each chunk of a series to a few summary numbers before anything is
combined across chunks, so a long series is split over many tasks and only
a small table (one row per chunk and signal) needs ordered processing.
Profits stay in exact integer cents until the output.
"""

from __future__ import annotations

from typing import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.systems import DIVISOR_LENGTHS, System, default_signals, divisor_column, make_system
from ledgerline.operators import series, trading
from ledgerline.operators.series import from_cents
from ledgerline.session import work_dir


def _signals(signals: Sequence[System] | None) -> list[System]:
    return default_signals() if signals is None else list(signals)


def _cents(x: Column) -> Column:
    return F.round(x * series.PRICE_SCALE).cast("long")


def system_leaderboard(stats: DataFrame) -> DataFrame:
    """Rank signals by their total profit summed over instruments.

    ``stats`` is a backtest result.  The ranking window covers one row per
    signal (a catalogue-sized table), and sums are exact in cents so equal
    totals tie."""
    g = stats.groupBy("system").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(F.col("grand_total") > 0).alias("profitable_symbols"),
        F.sum(_cents(F.col("grand_total"))).alias("sum_cents"),
        F.sum("win_count").alias("wins"), F.sum("loss_count").alias("losses"),
        F.sum("tie_count").alias("ties"))
    rank = F.rank().over(Window.orderBy(F.desc("sum_cents"))).cast("int")
    return g.select(
        "system", "symbols", "profitable_symbols",
        from_cents(F.col("sum_cents")).alias("sum_total"),
        (F.col("sum_cents") / F.col("symbols") / F.lit(float(series.PRICE_SCALE))).alias("avg_total"),
        "wins", "losses", "ties", rank.alias("rank"))


def best_system_per_symbol(stats: DataFrame) -> DataFrame:
    """Per instrument, the signal with the highest total; ties go to the
    smallest name.  An aggregation with a composite ordering key."""
    order = F.struct((-F.col("grand_total")).alias("g"), F.col("system").alias("s"))
    best = F.min_by(F.struct("system", "grand_total", "win_count", "loss_count", "tie_count"), order)
    return stats.groupBy("symbol").agg(best.alias("b")).select("symbol", "b.*")


def last_traded(numbered: DataFrame) -> DataFrame:
    """Per symbol, increment and price (cents) of the last traded row."""
    return (numbered.where(F.col("traded")).groupBy("symbol")
            .agg(F.max_by(F.struct("increment", "cents"), F.col("t")).alias("lt"))
            .select("symbol", F.col("lt.increment").alias("last_increment"),
                    F.col("lt.cents").alias("last_cents")))


def open_positions(quotes: DataFrame, signals: Sequence[System] | None = None,
                   warmup: str = "replay", bucket_bits: int = series.DEFAULT_BUCKET_BITS,
                   chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Open position of every signal on every instrument after its last
    traded row, with the entry (last position change) and the unrealised
    profit at the last close."""
    sigs = trading.check_signals(_signals(signals))
    numbered = series.number_series(quotes, bucket_bits)
    last = trading.chunk_trades(numbered, sigs, chunk_rows, warmup=warmup).groupBy("symbol", "sid").agg(
        F.max_by("last_increment", "part").alias("entry_increment"),
        F.max_by("last_cents", "part").alias("entry_cents"), F.max_by("last_position", "part").alias("position"))
    x = last.join(last_traded(numbered), "symbol")
    pos = F.col("position")
    return x.select(
        "symbol", trading.signal_name(sigs).alias("system"), pos.cast("int").alias("position"),
        "entry_increment", from_cents(F.col("entry_cents")).alias("entry_price"),
        "last_increment", from_cents(F.col("last_cents")).alias("last_price"),
        from_cents(pos * (F.col("last_cents") - F.col("entry_cents"))).alias("unrealised"))


def _chunk_segments(changes: DataFrame) -> DataFrame:
    """Per (symbol, part, system): the chunk's first trade (profit, or the
    pending price and position), and running-total statistics of the
    remaining trades: their sum, highest and lowest prefix sum (0 for the
    empty prefix included) and largest drop within them."""
    w = Window.partitionBy("symbol", "part", "sid").orderBy("t")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    x = changes.withColumn("rn", F.row_number().over(w))
    x = x.withColumn("rest", F.when(F.col("rn") == 1, F.lit(0)).otherwise(F.col("profit")))
    x = x.withColumn("cum", F.sum("rest").over(running))
    x = x.withColumn("drop", F.max("cum").over(running) - F.col("cum"))
    first = F.col("rn") == 1
    return x.groupBy("symbol", "part", "sid").agg(
        F.count(F.lit(1)).alias("trades"),
        F.max(F.when(first, F.col("profit"))).alias("first_profit"),
        F.max(F.when(first & F.col("profit").isNull(), F.col("cents"))).alias("pending_cents"),
        F.max(F.when(first & F.col("profit").isNull(), F.col("prev_position"))).alias("pending_prev"),
        F.max(F.when(first, F.col("t"))).alias("first_t"),
        F.sum("rest").alias("rest_sum"), F.max("cum").alias("rest_max"),
        F.min("cum").alias("rest_min"), F.max("drop").alias("rest_drop"),
        F.max_by(F.col("cents"), F.col("t")).alias("last_cents"))


def _resolve_first(seg: DataFrame) -> DataFrame:
    earlier = Window.partitionBy("symbol", "sid").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    seg = seg.withColumn("carried", F.last("last_cents", ignorenulls=True).over(earlier))
    first = F.coalesce(F.col("first_profit"),
                       F.col("pending_prev") * (F.col("pending_cents") - F.col("carried")))
    return seg.withColumn("first", first)


def drawdown_by_system(quotes: DataFrame, signals: Sequence[System] | None = None,
                       warmup: str = "replay", bucket_bits: int = series.DEFAULT_BUCKET_BITS,
                       chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Trades, final total, peak total and largest drawdown of the realised
    profit curve (starting at 0) of every signal on every instrument.

    Each chunk is summarised as (total, highest prefix, lowest prefix,
    largest drop); these combine associatively, so a window over the small
    per-chunk table adds the running offset of earlier chunks."""
    sigs = trading.check_signals(_signals(signals))
    rows = trading.signal_rows(quotes, sigs, warmup, bucket_bits, chunk_rows)
    seg = _resolve_first(_chunk_segments(trading.change_rows(rows)))
    x = seg.select(
        "symbol", "sid", "part", "trades",
        (F.col("first") + F.col("rest_sum")).alias("total"),
        F.greatest(F.lit(0), F.col("first") + F.col("rest_max")).alias("hi"),
        F.least(F.lit(0), F.col("first") + F.col("rest_min")).alias("lo"),
        F.greatest(F.col("rest_drop"), -(F.col("first") + F.col("rest_min")), F.lit(0)).alias("dd"))
    earlier = Window.partitionBy("symbol", "sid").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    x = x.withColumn("offset", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    x = x.withColumn("peak", F.col("offset") + F.col("hi"))
    x = x.withColumn("peak_before", F.coalesce(F.max("peak").over(earlier), F.lit(0)))
    x = x.withColumn("chunk_dd", F.greatest(
        F.col("dd"), F.col("peak_before") - (F.col("offset") + F.col("lo"))))
    out = x.groupBy("symbol", "sid").agg(
        F.sum("trades").alias("trades"), F.sum("total").alias("total"),
        F.max("peak").alias("peak"), F.max("chunk_dd").alias("dd"))
    return out.select("symbol", trading.signal_name(sigs).alias("system"), "trades",
                      from_cents(F.col("total")).alias("grand_total"),
                      from_cents(F.greatest(F.col("peak"), F.lit(0))).alias("peak_total"),
                      from_cents(F.col("dd")).alias("max_drawdown"))


def walk_forward_selection(quotes: DataFrame, block: int = 250,
                           signals: Sequence[System] | None = None, warmup: str = "replay",
                           bucket_bits: int = series.DEFAULT_BUCKET_BITS,
                           chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Walk-forward test: blocks of ``block`` traded rows per symbol; in
    block k >= 2 trade the signal that earned most in block k-1 (ties to
    the smallest name) and report its profit in block k.

    Trades are summed once, per chunk, block and signal.  Each block then
    holds the profits of all signals in one array, and its winner moves to the
    next block in an aggregation, never a window over a whole series."""
    if block < 1:
        raise ValueError("block must be at least 1")
    # In name order, so the first of equal profits has the smallest name.
    sigs = sorted(trading.check_signals(_signals(signals)), key=lambda s: s.name)
    numbered = series.number_series(quotes, bucket_bits)
    block_sql = f"CAST((t - 1) div {int(block)} + 1 AS INT)"
    block_of = F.expr(block_sql)
    trades = trading.chunk_trades(numbered, sigs, chunk_rows, block_sql, warmup).withColumnRenamed("within", "block")
    partials = trading.resolve_chunks(trades, "block")
    earned = (partials.groupBy("symbol", "block", "sid")
              .agg(F.sum(F.col("total") + F.coalesce("pending_profit", F.lit(0))).alias("p"))
              .groupBy("symbol", "block")
              .agg(F.map_from_entries(F.collect_list(F.struct("sid", "p"))).alias("earned")))
    blocks = (numbered.where(F.col("traded")).groupBy("symbol", block_of.alias("block"))
              .agg(F.min("increment").alias("first_increment")))
    profits = F.transform(F.sequence(F.lit(0), F.lit(len(sigs) - 1)),
                          lambda sid: F.coalesce(F.try_element_at("earned", sid), F.lit(0).cast("long")))
    x = blocks.join(earned, ["symbol", "block"], "left").withColumn("p", profits)
    x = x.withColumn("best", F.array_position("p", F.array_max("p")).cast("int") - 1)
    x = x.select("symbol", F.inline(F.expr(
        "array(named_struct('block', block, 'first_increment', first_increment, 'p', p, 'sid', int(null)),"
        " named_struct('block', block + 1, 'first_increment', null, 'p', null, 'sid', best))")))
    out = x.groupBy("symbol", "block").agg(
        F.max("first_increment").alias("first_increment"), F.max("p").alias("p"), F.max("sid").alias("sid"))
    return out.where(F.col("p").isNotNull() & F.col("sid").isNotNull()).select(
        "symbol", "block", "first_increment", trading.signal_name(sigs).alias("system"),
        from_cents(F.get("p", F.col("sid"))).alias("block_profit"))


def system_search(quotes: DataFrame, warmup: str = "replay", bucket_bits: int = series.DEFAULT_BUCKET_BITS,
                  chunk_rows: int = series.DEFAULT_CHUNK_ROWS, most_steps: int = 100) -> DataFrame:
    """Grow a system divisor by divisor on early prices and show what each
    step earns on later ones.

    The first half of each symbol's traded rows is early.  A step adds the
    length to team A or B that earns most there, over all symbols; equal
    profits go to team A, then to the smaller length.  The search ends when no
    addition earns more.  All twenty additions of a step are traded in one
    pass over the stored series, and one row for each comes back."""
    spark = quotes.sparkSession
    path = work_dir(spark, "numbered-quotes")
    series.number_series(quotes, bucket_bits).write.parquet(path)
    numbered = spark.read.parquet(path)
    half = (numbered.where("traded").groupBy("symbol").agg(F.floor(F.max("t") / 2).alias("half")))

    def profits(systems: list[System]) -> dict[int, tuple[int, int]]:
        rows = trading.signal_rows(None, systems, warmup, chunk_rows=chunk_rows, numbered=numbered)
        changes = trading.change_rows(rows).join(half, "symbol").withColumn("late", F.col("t") > F.col("half"))
        partials = trading.resolve_chunks(trading.chunk_partials(changes, "late"), "late")
        earned = F.col("total") + F.coalesce("pending_profit", F.lit(0))
        return {r.sid: (r.early, r.late) for r in partials.groupBy("sid").agg(
            F.sum(F.when(~F.col("late"), earned).otherwise(0)).alias("early"),
            F.sum(F.when(F.col("late"), earned).otherwise(0)).alias("late")).collect()}

    team_a, team_b, best, steps = [], [], None, []
    while len(steps) < most_steps:
        additions = [(team, n) for team in ("A", "B") for n in DIVISOR_LENGTHS]
        systems = [make_system(sorted(team_a + [n] * (team == "A")), sorted(team_b + [n] * (team == "B"))) for team, n in additions]
        found = profits(systems)
        if not found:
            break
        k = max(found, key=lambda sid: (found[sid][0], -sid))
        early, late = found[k]
        if best is not None and early <= best:
            break
        best = early
        team, length = additions[k]
        (team_a if team == "A" else team_b).append(length)
        steps.append((len(steps) + 1, team, length, systems[k].name, early / series.PRICE_SCALE, late / series.PRICE_SCALE))
    return spark.createDataFrame(steps, "step int, team string, length int, system string, early_profit double, late_profit double")


def buy_and_hold_check(quotes: DataFrame, signals: Sequence[System] | None = None, **kw) -> DataFrame:
    """Per signal: on how many instruments it earns more than holding one unit
    from the first to the last traded row, with both profits summed.

    Realised and unrealised profit together are the position held on each
    traded row times the price change to the next one, so no trade is matched
    with its entry."""
    sigs = trading.check_signals(_signals(signals))
    change = F.coalesce(F.col("next_cents") - F.col("cents"), F.lit(0))
    per_symbol = (trading.signal_rows(quotes, sigs, **kw).groupBy("symbol", "sid")
                  .agg(F.sum(trading.position_of(F.col("signal")) * change).alias("full"),
                       F.sum(change).alias("holding")))
    total = per_symbol.groupBy("sid").agg(
        F.count(F.lit(1)).alias("symbols"), F.count_if(F.col("full") > F.col("holding")).alias("beaten"),
        F.sum("full").alias("full"), F.sum("holding").alias("holding"))
    return total.select(trading.signal_name(sigs).alias("system"), "symbols", "beaten",
                        from_cents(F.col("full")).alias("full_profit"),
                        from_cents(F.col("holding")).alias("holding_profit"))


def system_agreement(quotes: DataFrame, signals: Sequence[System] | None = None, **kw) -> DataFrame:
    """For each two signals: traded rows, those on which both hold the same
    position, and their share.

    With positions of -1 and +1 the product of two columns counts equal rows
    minus unequal ones.  Each task multiplies its position matrix with itself
    and returns one number a pair, whatever its number of rows."""
    sigs = sorted(trading.check_signals(_signals(signals)), key=lambda s: s.name)
    lengths = trading.used_lengths(sigs)
    weights = np.array([[s.weight(n) for s in sigs] for n in lengths], dtype=np.float64)
    seeded = np.array([s.with_zero for s in sigs])
    first, second = np.triu_indices(len(sigs), 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product, n_rows = np.zeros((len(sigs), len(sigs))), 0
        for batch in batches:
            zero, *divisors = (c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns)
            signal = np.column_stack(divisors) @ weights
            signal += np.where(seeded, zero[:, None] * series.PRICE_SCALE, 0)
            position = np.where(signal < 0, -1, 1).astype(np.float32)
            product += position.T @ position
            n_rows += batch.num_rows
        if n_rows:
            same = (product[first, second] + n_rows) / 2
            yield pa.RecordBatch.from_arrays(
                [pa.array(first, pa.int32()), pa.array(second, pa.int32()),
                 pa.array(np.full(len(first), n_rows), pa.int64()), pa.array(same.astype(np.int64))],
                ["a", "b", "rows", "same_rows"])

    rows = series.series_divisors(quotes, lengths, **kw).where("traded")
    pairs = rows.select("zero", *[divisor_column(n) for n in lengths]).mapInArrow(
        count, "a int, b int, rows bigint, same_rows bigint")
    return (pairs.groupBy("a", "b").agg(F.sum("rows").alias("rows"), F.sum("same_rows").alias("same_rows"))
            .select(trading.signal_name(sigs, "a").alias("system_a"), trading.signal_name(sigs, "b").alias("system_b"),
                    "rows", "same_rows", (F.col("same_rows") / F.col("rows")).alias("agreement")))


def quote_validation(quotes: DataFrame) -> DataFrame:
    """Per symbol: rows, distinct rows, repeats, distinct rows without a
    price, first and last increment, and the number of gaps between
    neighbouring increments.  A gap count is the number of runs of
    consecutive increments minus one; a run starts at an increment whose
    predecessor is absent, found with an anti-join on (symbol, increment)."""
    g = quotes.groupBy("symbol", "increment", "price", "zero").agg(F.count(F.lit(1)).alias("n"))
    per = g.groupBy("symbol").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(~series.traded_flag(F.col("price"))).alias("null_prices"),
        F.min("increment").alias("first_increment"), F.max("increment").alias("last_increment"))
    inc = g.select("symbol", "increment").where(F.col("increment").isNotNull()).distinct()
    follow = inc.select("symbol", (F.col("increment") + 1).alias("increment"))
    starts = inc.join(follow, ["symbol", "increment"], "left_anti")
    runs = starts.groupBy("symbol").agg(F.count(F.lit(1)).alias("runs"))
    out = per.join(runs, "symbol", "left")
    return out.select(
        "symbol", "rows", "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"), "null_prices",
        "first_increment", "last_increment",
        F.greatest(F.coalesce(F.col("runs"), F.lit(0)) - 1, F.lit(0)).cast("long").alias("gaps"))
