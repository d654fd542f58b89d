"""Signals, positions and the trading rule, for many systems at once.

Trading rule: a signal below 0 holds a short position (-1), otherwise long
(+1).  The position starts at 0, and whenever it changes the strategy trades
one unit at that row's price with no costs.  The trade realises
``prev_position * (price - entry_price)``, where the entry price is the
price of the previous trade; the opening trade realises 0 (a tie) and the
last position stays open.

Plan.  ``trading_rows`` gives each traded row its divisors and those of the
previous traded row.  A system is linear in the divisors, so exploding the
signal ids 0 .. S-1 and looking up each id's integer weights in small
literal arrays yields every system's current and previous signal as two
dot products, with no join.  Only rows whose position changes survive
(about a quarter).  Their entry price is a ``lag`` inside the row's chunk;
the first trade of each chunk gets its entry price from a small per-chunk
summary, carried forward over chunks.  Aggregation is partial per chunk, so
a long series never lands in a single task.  Signals are carried as integer
ids and named only in the output.  Where sums over trades suffice, as in a
backtest, ``chunk_trades`` finds them without repeating rows per signal.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.split_ma import divisors_of, warmup_weights
from ledgerline.functions.systems import (
    System, default_signals, default_systems, divisor_column, make_system)
from ledgerline.operators.series import (
    DEFAULT_BUCKET_BITS, DEFAULT_CHUNK_ROWS, PRICE_SCALE, expansion_partitions, from_cents, number_series,
    series_divisors, traded_chunks, trading_rows)

STATS_COLUMNS = ("symbol", "system", "position_price", "last_position", "win_count",
                 "loss_count", "tie_count", "grand_total")


def used_lengths(signals: Sequence[System]) -> list[int]:
    """Divisor lengths the signals need; one where all weights cancel out."""
    return sorted({n for s in signals for n in s.lengths}) or [2]


def check_signals(signals: Sequence[System]) -> list[System]:
    signals = list(signals)
    if not signals:
        raise ValueError("at least one signal is needed")
    names = [s.name for s in signals]
    if len(set(names)) != len(names):
        raise ValueError("signal names must be unique")
    return signals


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def signal_name(signals: Sequence[System], sid: str = "sid") -> Column:
    """Name of signal ``sid`` (0-based position in ``signals``)."""
    names = "array(" + ", ".join(_sql_text(s.name) for s in signals) + ")"
    return F.expr(f"element_at({names}, {sid} + 1)")


def _weights_sql(signals: Sequence[System], lengths: Sequence[int]) -> str:
    structs = []
    for i, s in enumerate(signals):
        fields = [f"'sid', {i}", f"'wz', {1.0 if s.with_zero else 0.0}D"]
        fields += [f"'w{n}', {float(s.weight(n))}D" for n in lengths]
        structs.append("named_struct(" + ", ".join(fields) + ")")
    return "array(" + ", ".join(structs) + ")"


def signal_sql(signals: Sequence[System], lengths: Sequence[int], prefix: str = "") -> str:
    """SQL of the signal in cents for the exploded weights ``s``: the zero
    seed (for systems) plus the weighted divisors.

    Doubles hold these sums exactly (integer cents times small integer
    weights, far below 2**53), and double arithmetic keeps the generated
    code free of overflow checks, which matters in the widest stage."""
    terms = []
    if any(s.with_zero for s in signals):
        terms.append(f"s.wz * CAST({prefix}zero AS DOUBLE) * {float(PRICE_SCALE)}D")
    for n in lengths:
        if any(s.weight(n) for s in signals):
            terms.append(f"s.w{n} * CAST({prefix}{divisor_column(n)} AS DOUBLE)")
    return " + ".join(terms)


def explode_signals(rows: DataFrame, signals: Sequence[System],
                    lengths: Sequence[int] = ()) -> DataFrame:
    """Each row once per signal: ``s`` holds the signal's id and weights
    (a literal array, so no join), ``sid`` its id 0 .. len(signals) - 1."""
    x = rows.withColumn("s", F.explode(F.expr(_weights_sql(signals, lengths))))
    return x.withColumn("sid", F.col("s.sid"))


def signal_rows(quotes: DataFrame | None, signals: Sequence[System], warmup: str = "replay",
                bucket_bits: int = DEFAULT_BUCKET_BITS,
                chunk_rows: int = DEFAULT_CHUNK_ROWS, numbered: DataFrame | None = None
                ) -> DataFrame:
    """One row per traded row and signal, partitioned by series chunk.

    Columns: symbol, part, t, increment, price, cents, next_cents, sid,
    signal and prev_signal (cents, as exact doubles; prev_signal is the
    previous traded row's signal, null on a series' first traded row).  ``numbered`` may supply
    numbered distinct rows instead of ``quotes``.
    """
    signals = check_signals(signals)
    lengths = used_lengths(signals)
    div = series_divisors(quotes, lengths, warmup, bucket_bits, chunk_rows, numbered)
    carry = ["zero"] + [divisor_column(n) for n in lengths]
    tr = trading_rows(div, carry, chunk_rows)
    x = explode_signals(tr, signals, lengths)
    return x.select("symbol", "part", "t", "increment", "price", "cents", "next_cents", "sid",
                    F.expr(signal_sql(signals, lengths)).alias("signal"),
                    F.expr(signal_sql(signals, lengths, "prev_")).alias("prev_signal"))


def position_of(signal: Column) -> Column:
    """-1 for a negative signal, +1 otherwise (a zero signal is long)."""
    return F.when(signal < 0, F.lit(-1)).otherwise(F.lit(1))


def with_positions(rows: DataFrame) -> DataFrame:
    return rows.withColumn("position", position_of(F.col("signal"))).withColumn(
        "prev_position",
        F.when(F.col("prev_signal").isNull(), F.lit(0)).otherwise(position_of(F.col("prev_signal"))))


def change_rows(rows: DataFrame) -> DataFrame:
    """Rows where a signal's position changes, with ``entry_cents`` (previous
    change in the same chunk) and ``profit`` (cents).  ``profit`` is null on
    a chunk's first trade when its entry lies in an earlier chunk; see
    ``resolve_chunks``."""
    ch = with_positions(rows).where(F.col("position") != F.col("prev_position"))
    ch = ch.select("symbol", "part", "sid", "t", "increment", "price", "cents", "position",
                   "prev_position")
    w = Window.partitionBy("symbol", "part", "sid").orderBy("t")
    ch = ch.withColumn("entry_cents", F.lag("cents", 1).over(w))
    profit = (F.when(F.col("prev_position") == 0, F.lit(0).cast("long"))
              .when(F.col("entry_cents").isNotNull(),
                    F.col("prev_position") * (F.col("cents") - F.col("entry_cents"))))
    return ch.withColumn("profit", profit)


def chunk_partials(changes: DataFrame, *within: str) -> DataFrame:
    """Per (symbol, part, sid) and the columns ``within``: outcome counts and profit of the trades whose
    entry is known, the pending first trade, and the last trade's price.
    Every aggregate has a fixed-width buffer, so this is a hash aggregation
    over the existing chunk partitioning."""
    pending = F.col("profit").isNull()
    p = F.col("profit")
    return changes.groupBy("symbol", "part", "sid", *within).agg(
        F.count_if(p > 0).alias("wins"), F.count_if(p < 0).alias("losses"),
        F.count_if(p == 0).alias("ties"),
        F.coalesce(F.sum(p), F.lit(0).cast("long")).alias("total"),
        F.max(F.when(pending, F.col("cents"))).alias("pending_cents"),
        F.max(F.when(pending, F.col("prev_position"))).alias("pending_prev"),
        F.max(F.when(pending, F.col("t"))).alias("pending_t"),
        F.max_by(F.col("cents"), F.col("t")).alias("last_cents"),
    )


CHUNK_TRADES = pa.schema(
    [("symbol", pa.string()), ("part", pa.int64()), ("sid", pa.int32()), ("within", pa.int32())]
    + [(c, pa.int64()) for c in ("wins", "losses", "ties", "total", "pending_cents", "pending_prev",
                                 "last_cents", "last_increment", "last_position")])


def summed_trades(signal: np.ndarray, own: np.ndarray, opens: np.ndarray, cents: np.ndarray,
                  increment: np.ndarray, within: np.ndarray) -> list[pa.Array]:
    """Trades of one chunk: ``sid`` and the columns after it in ``CHUNK_TRADES``.

    ``signal`` has a line for each signal.  Only rows marked ``own`` trade, and
    those marked ``opens`` have no position before them."""
    short = signal < 0
    change = np.empty_like(short)
    np.not_equal(short[:, 1:], short[:, :-1], out=change[:, 1:])
    change[:, opens] = True
    change[:, ~own] = False
    at = np.flatnonzero(change)
    sid, row = np.divmod(at, len(cents))
    now_short = short.ravel()[at]
    # A position that changes was the opposite one.
    held = np.where(opens[row], 0, np.where(now_short, 1, -1))
    price, block = cents[row], within[row]
    new_signal = np.diff(sid, prepend=-1) != 0
    pending = new_signal & (held != 0)
    profit = np.where(new_signal, 0, held * np.diff(price, prepend=0))
    first = np.flatnonzero(new_signal | (np.diff(block, prepend=-1) != 0))
    last = np.append(first[1:], len(sid))[:len(first)] - 1

    def total(x: np.ndarray) -> np.ndarray:
        return np.add.reduceat(x.astype(np.int64), first) if len(first) else first

    return [pa.array(sid[first], pa.int32()), pa.array(block[first], pa.int32()),
            *map(pa.array, (total(profit > 0), total(profit < 0), total((profit == 0) & ~pending), total(profit))),
            pa.array(price[first], mask=~pending[first]), pa.array(held[first], mask=~pending[first]),
            pa.array(price[last]), pa.array(increment[row[last]]),
            pa.array(np.where(now_short[last], -1, 1))]


def chunk_trades(numbered: DataFrame, signals: Sequence[System], chunk_rows: int = DEFAULT_CHUNK_ROWS,
                 within: str = "0", warmup: str = "replay") -> DataFrame:
    """``chunk_partials`` of every signal, straight from the rows of ``number_series``.

    A chunk's divisors and signals are found in its task, so its rows are neither
    widened, repeated nor sorted per signal, and only sums leave the task.
    ``within`` is SQL of an integer that never falls along a series and divides its
    chunks; the result also has the increment and position of each last trade."""
    lengths = used_lengths(signals)
    early = warmup_weights(lengths, warmup)
    weights = np.array([[s.weight(n) for n in lengths] for s in signals], dtype=np.float64)
    seeded = np.array([s.with_zero for s in signals])

    def trades(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("t")
        own, r, cents, increment, zero, part_of = (
            rows[c].to_numpy() for c in ("own", "r", "cents", "increment", "zero", "within"))
        signal = weights @ divisors_of(r, cents, lengths, early).astype(np.float64)
        opens = np.zeros(len(r), dtype=bool)
        opens[0] = True
        if seeded.any() and np.any(zero != 0):
            signal += seeded[:, None] * (zero.astype(np.float64) * PRICE_SCALE)
            # A row whose zero is null has no signal, and the next one opens anew.
            opens[1:] = np.isnan(zero[:-1])
        sums = summed_trades(signal, own, opens, cents, increment, part_of)
        return pa.Table.from_arrays([*(pa.repeat(k, len(sums[0])) for k in key), *sums], schema=CHUNK_TRADES)

    x = traded_chunks(numbered, max(lengths), max(chunk_rows, *lengths, 1),
                      ["increment", "zero", f"CAST({within} AS INT) AS within"])
    return x.groupBy("symbol", "part").applyInArrow(
        trades, "symbol string, part bigint, sid int, within int, "
        + ", ".join(f"{c} bigint" for c in CHUNK_TRADES.names[4:]))


def resolve_chunks(partials: DataFrame, *within: str) -> DataFrame:
    """Add ``carried`` (price of the last trade in an earlier chunk) and
    ``pending_profit`` (profit of the chunk's first trade when it was
    pending).  A window over the small per-chunk table, one partition per
    (symbol, signal).  ``within`` names the columns that divide a chunk, in
    the order of its rows."""
    earlier = Window.partitionBy("symbol", "sid").orderBy("part", *within).rowsBetween(
        Window.unboundedPreceding, -1)
    r = partials.withColumn("carried", F.last("last_cents", ignorenulls=True).over(earlier))
    return r.withColumn("pending_profit",
                        F.col("pending_prev") * (F.col("pending_cents") - F.col("carried")))


def outcome_sums() -> list[Column]:
    """Outcome counts and profit (cents) over rows of ``resolve_chunks``."""
    pp = F.col("pending_profit")
    return [(F.sum("wins") + F.count_if(pp > 0)).alias("win_count"),
            (F.sum("losses") + F.count_if(pp < 0)).alias("loss_count"),
            (F.sum("ties") + F.count_if(pp == 0)).alias("tie_count"),
            (F.sum("total") + F.coalesce(F.sum(pp), F.lit(0))).alias("total_cents")]


def stats_from_chunks(resolved: DataFrame, signals: Sequence[System]) -> DataFrame:
    return resolved.groupBy("symbol", "sid").agg(*outcome_sums()).select(
        "symbol", signal_name(signals).alias("system"),
        F.lit(0.0).alias("position_price"), F.lit(0).alias("last_position"),
        "win_count", "loss_count", "tie_count",
        from_cents(F.col("total_cents")).alias("grand_total"))


def backtest(quotes: DataFrame, signals: Sequence[System] | None = None,
             warmup: str = "replay", bucket_bits: int = DEFAULT_BUCKET_BITS,
             chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Stats of every signal on every series: one row per symbol with a
    traded row and per signal, columns ``STATS_COLUMNS``.  Defaults to the
    144 signals (ten divisors and the 134-system catalogue)."""
    return backtest_numbered(number_series(quotes, bucket_bits), signals, warmup, chunk_rows)


def backtest_numbered(numbered: DataFrame, signals: Sequence[System] | None = None,
                      warmup: str = "replay", chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """``backtest`` over rows already screened and numbered by ``series.number_distinct``."""
    signals = check_signals(default_signals() if signals is None else signals)
    return stats_from_chunks(resolve_chunks(chunk_trades(numbered, signals, chunk_rows, warmup=warmup)), signals)


def team_input(quotes: DataFrame, team_a: Sequence[int], team_b: Sequence[int]
               ) -> tuple[DataFrame, list[System]]:
    """Quotes and signals of one system; no quotes when both teams are empty,
    since such a system has no signal."""
    if len(team_a) == 0 and len(team_b) == 0:
        return quotes.where(F.lit(False)), [one_system()]
    return quotes, [one_system(team_a, team_b)]


def one_system(team_a: Sequence[int] = (2,), team_b: Sequence[int] = (4,)) -> System:
    return make_system(list(team_a), list(team_b))


def backtest_one(quotes: DataFrame, team_a: Sequence[int] = (2,), team_b: Sequence[int] = (4,),
                 **kw) -> DataFrame:
    """Stats of one system on every series (one row per symbol)."""
    return backtest(*team_input(quotes, team_a, team_b), **kw)


def system_signal(quotes: DataFrame, team_a: Sequence[int] = (2,), team_b: Sequence[int] = (4,),
                  warmup: str = "replay", bucket_bits: int = DEFAULT_BUCKET_BITS,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Signal of one system on every distinct row (null prices included).
    Both teams empty gives no rows."""
    if len(team_a) == 0 and len(team_b) == 0:
        return quotes.sparkSession.createDataFrame(
            [], "symbol string, increment bigint, price double, system string, signal double")
    return system_sweep(quotes, [one_system(team_a, team_b)], warmup, bucket_bits, chunk_rows)


def by_signal_size(rows: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Rows with divisors of like size in the same task, for tables that hold
    every signal of every row.

    Parquet keeps the different values of a column in a dictionary of bounded
    size, and short codes for them in the rows.  Signals of like size have few
    different values; over all sizes they are too many for the dictionary, and
    each signal takes its full eight bytes."""
    size = F.greatest(F.lit(0), *[F.abs(divisor_column(n)) for n in lengths])
    return rows.repartitionByRange(expansion_partitions(rows), size, "symbol", "increment")


def system_sweep(quotes: DataFrame, systems: Sequence[System] | None = None,
                 warmup: str = "replay", bucket_bits: int = DEFAULT_BUCKET_BITS,
                 chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Signals of a catalogue (default: the 134 systems) on every distinct
    row of every series, null-price rows included."""
    systems = check_signals(default_systems() if systems is None else systems)
    lengths = used_lengths(systems)
    div = series_divisors(quotes, lengths, warmup, bucket_bits, chunk_rows)
    x = explode_signals(by_signal_size(div, lengths), systems, lengths)
    return x.select("symbol", "increment", "price", signal_name(systems).alias("system"),
                    from_cents(F.expr(signal_sql(systems, lengths))).alias("signal"))


def signal_points(quotes: DataFrame, signals: Sequence[System] | None = None, **kw) -> DataFrame:
    """Every traded row with each of the 144 signals (long format)."""
    signals = check_signals(default_signals() if signals is None else signals)
    lengths = used_lengths(signals)
    rows = by_signal_size(series_divisors(quotes, lengths, **kw).where("traded"), lengths)
    return explode_signals(rows, signals, lengths).select(
        "symbol", signal_name(signals).alias("system"), "increment", "price",
        from_cents(F.expr(signal_sql(signals, lengths))).alias("signal"))


def positions(quotes: DataFrame, team_a: Sequence[int] = (2,), team_b: Sequence[int] = (4,),
              **kw) -> DataFrame:
    """Position of one system on every traded row."""
    rows = with_positions(signal_rows(*team_input(quotes, team_a, team_b), **kw))
    return rows.select("symbol", "increment", "price",
                       from_cents(F.col("signal")).alias("signal"),
                       F.col("position").cast("int").alias("position"))


def position_changes(quotes: DataFrame, team_a: Sequence[int] = (2,),
                     team_b: Sequence[int] = (4,), **kw) -> DataFrame:
    """Rows where one system's position changes."""
    rows = with_positions(signal_rows(*team_input(quotes, team_a, team_b), **kw))
    ch = rows.where(F.col("position") != F.col("prev_position"))
    return ch.select("symbol", "increment", "price",
                     F.col("prev_position").cast("int").alias("prev_position"),
                     F.col("position").cast("int").alias("position"))


def ledger_rows(quotes: DataFrame, signals: Sequence[System], **kw) -> DataFrame:
    """Every trade of the given signals with its entry price: symbol, part,
    sid, t, increment, price, cents, prev_position, position, entry_cents (null
    on the opening trade) and profit (cents).

    A trade's entry is the trade before it.  Within a chunk that is a ``lag``;
    the first trade of a chunk follows the last trade of an earlier one.  First
    and last trades, two a chunk at most, therefore form a group of their own
    for the second ``lag``, and all others stay with their chunk."""
    changes = change_rows(signal_rows(quotes, signals, **kw))
    within = Window.partitionBy("symbol", "part", "sid").orderBy("t")
    edge = F.col("entry_cents").isNull() | F.lead("t", 1).over(within).isNull()
    x = changes.withColumn("group", F.when(edge, F.lit(-1)).otherwise(F.col("part")))
    across = Window.partitionBy("symbol", "sid", "group").orderBy("t")
    x = x.withColumn("entry_cents", F.coalesce(F.col("entry_cents"), F.lag("cents", 1).over(across)))
    profit = (F.when(F.col("prev_position") == 0, F.lit(0).cast("long"))
              .otherwise(F.col("prev_position") * (F.col("cents") - F.col("entry_cents"))))
    return x.select("symbol", "part", "sid", "t", "increment", "price", "cents",
                    "prev_position", "position", "entry_cents", profit.alias("profit"))


def outcome_of(profit: Column) -> Column:
    return (F.when(profit > 0, F.lit("win")).when(profit < 0, F.lit("loss"))
            .otherwise(F.lit("tie")))


def trade_ledger(quotes: DataFrame, team_a: Sequence[int] = (2,), team_b: Sequence[int] = (4,),
                 **kw) -> DataFrame:
    """Trade-by-trade ledger of one system."""
    x = ledger_rows(*team_input(quotes, team_a, team_b), **kw)
    return x.select("symbol", "increment", "price",
                    F.col("prev_position").cast("int").alias("prev_position"),
                    F.col("position").cast("int").alias("position"),
                    from_cents(F.col("entry_cents")).alias("entry_price"),
                    from_cents(F.col("profit")).alias("profit"),
                    outcome_of(F.col("profit")).alias("outcome"))
