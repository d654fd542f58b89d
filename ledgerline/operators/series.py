"""Price series: distinct rows, dense numbering and split moving averages.

A series is the rows of one symbol in ascending ``increment`` order.  The
indicators look back up to 19 rows and the trading rule looks one traded row
back and one ahead, so every step is a window over a series.  A plain
``Window.partitionBy("symbol")`` would put a whole series in one task, and a
single instrument may hold a large share of all rows.  Instead:

1. Rows are de-duplicated and numbered inside buckets of ``2**bucket_bits``
   consecutive increments; a small per-bucket count table and a running sum
   over it turn the local numbers into the dense row number ``r`` and the
   traded-row number ``t`` of the whole series.
2. Windows then run over chunks of ``chunk_rows`` consecutive rows.  The last
   rows of each chunk are copied into the next chunk as a read-only halo, so
   ``lag`` sees the same neighbours it would see over the whole series, and
   the copies are dropped after the window.

Both steps partition by ``(symbol, bucket)`` or ``(symbol, chunk)``, so no
task ever holds more than one bucket or chunk of a series, whatever the
series' length.  The small tables have one row per bucket.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.split_ma import warmup_sql
from ledgerline.functions.systems import DIVISOR_LENGTHS, check_length, divisor_column

DEFAULT_BUCKET_BITS = 16
DEFAULT_CHUNK_ROWS = 1 << 13
PRICE_SCALE = 100  # prices carry at most two decimals; sums run in cents


def traded_flag(price: Column) -> Column:
    """True for rows that can trade: a price that is neither null nor NaN."""
    return price.isNotNull() & ~F.isnan(price)


def price_cents(price: Column) -> Column:
    """Exact price in cents, 0 for a null or NaN price."""
    return (F.when(traded_flag(price), F.round(price * PRICE_SCALE))
            .otherwise(F.lit(0.0)).cast("long"))


def from_cents(c: Column) -> Column:
    return c.cast("double") / F.lit(float(PRICE_SCALE))


def distinct_quotes(quotes: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Distinct quote rows with their increment bucket.

    The shuffle is by ``(symbol, bucket)`` so the later numbering window
    reuses it; exact repeated rows count once.  The partition count is
    fixed because the rows are narrow while the work per row downstream is
    not, so merging partitions by bytes would starve the later stages.
    """
    q = quotes.select("symbol", "increment", "price", "zero",
                      F.shiftright("increment", bucket_bits).alias("bucket"))
    return q.repartition(expansion_partitions(q), "symbol", "bucket").dropDuplicates()


def number_series(quotes: DataFrame, bucket_bits: int = DEFAULT_BUCKET_BITS) -> DataFrame:
    """Distinct quote rows with dense numbers within their symbol.

    Adds ``cents`` (exact price, 0 when missing), ``traded`` (price present),
    ``r`` (1-based row number by increment) and ``t`` (number of traded rows
    up to and including this one).
    """
    return number_distinct(distinct_quotes(quotes, bucket_bits))


def flag_conflicts(d: DataFrame) -> DataFrame:
    """Add ``reason``: 'conflicting_repeat' on every row of a (symbol,
    increment) pair that carries two different rows, else null.  ``d`` is a
    result of ``distinct_quotes``, whose shuffle the check reuses.

    Versions of a pair are neighbours in the order that numbers the rows, so the
    check needs no group for each pair."""
    order = Window.partitionBy("symbol", "bucket").orderBy("increment")
    repeated = [F.coalesce(f("increment").over(order) == F.col("increment"), F.lit(False)) for f in (F.lag, F.lead)]
    return d.withColumn("reason", F.when(repeated[0] | repeated[1], F.lit("conflicting_repeat")))


def number_distinct(d: DataFrame, with_length: bool = False) -> DataFrame:
    """``number_series`` for rows already made distinct by ``distinct_quotes``.

    Rows with a ``reason`` from ``flag_conflicts`` are kept but not counted.
    ``with_length`` adds ``last_t``, the number of traded rows of the whole series."""
    usable = F.col("reason").isNull() if "reason" in d.columns else F.lit(True)
    # Both sides of the join below need a key.  Said here, they read the same shuffle.
    d = d.where(F.col("symbol").isNotNull() & F.col("bucket").isNotNull())
    d = d.withColumn("traded", traded_flag(F.col("price")))
    d = d.withColumn("cents", price_cents(F.col("price")))
    row, traded = usable.cast("long"), (usable & F.col("traded")).cast("long")

    local = Window.partitionBy("symbol", "bucket").orderBy("increment").rowsBetween(
        Window.unboundedPreceding, 0)
    numbered = d.select("*", F.sum(row).over(local).alias("rn"), F.sum(traded).over(local).alias("tn"))

    counts = d.groupBy("symbol", "bucket").agg(
        F.sum(row).alias("n_rows"), F.sum(traded).alias("n_traded"))
    before = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        "symbol", "bucket",
        F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("row_offset"),
        F.coalesce(F.sum("n_traded").over(before), F.lit(0)).alias("traded_offset"),
        *([F.sum("n_traded").over(Window.partitionBy("symbol")).alias("last_t")] if with_length else []),
    )
    return numbered.join(offsets, ["symbol", "bucket"]).select(
        "symbol", "increment", "price", "zero", "traded", "cents",
        (F.col("row_offset") + F.col("rn")).alias("r"),
        (F.col("traded_offset") + F.col("tn")).alias("t"),
        *(["reason"] if "reason" in d.columns else []), *(["last_t"] if with_length else []),
    )


def with_halo(df: DataFrame, order_col: str, chunk_rows: int, back: int,
              ahead: int = 0) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` consecutive numbers of
    ``order_col`` and copy the last ``back`` rows of each chunk into the next
    chunk and the first ``ahead`` rows into the previous one.

    Adds ``chunk`` (the row's own chunk) and ``part`` (the chunk this copy
    belongs to).  After a window over ``(symbol, part)`` keep
    ``part == chunk``.
    """
    if chunk_rows < max(back, ahead, 1):
        raise ValueError(f"chunk_rows must be at least {max(back, ahead, 1)}")
    idx = F.col(order_col) - 1
    chunk = F.expr(f"({order_col} - 1) div {chunk_rows}")
    pos = F.pmod(idx, F.lit(chunk_rows))
    targets = [chunk]
    if back > 0:
        targets.append(F.when(pos >= chunk_rows - back, chunk + 1))
    if ahead > 0:
        targets.append(F.when((pos < ahead) & (chunk > 0), chunk - 1))
    parts = F.filter(F.array(*targets), lambda p: p.isNotNull())
    return df.withColumn("chunk", chunk).withColumn("part", F.explode(parts))


def with_divisors(numbered: DataFrame, lengths: Sequence[int] = DIVISOR_LENGTHS,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS, warmup: str = "replay",
                  partitions: int | None = None) -> DataFrame:
    """Add ``d{n}`` (split moving average of length n, in cents) for each
    length to the rows of ``number_series``; keeps every distinct row.

    With T(r) the running total of a chunk, the newest n/2 prices less the n/2
    before them are T(r) - 2 T(r - n/2) + T(r - n), so a row costs the same for
    every length.  The first rows of a series, which lack a full window, take
    their values from the series' first prices.
    """
    lengths = [check_length(n) for n in lengths]
    longest = max(lengths)
    x = with_halo(numbered, "r", chunk_rows, longest - 1)
    x = x.repartition(partitions or expansion_partitions(x), "symbol", "part")
    w = Window.partitionBy("symbol", "part").orderBy("r")
    so_far = w.rowsBetween(Window.unboundedPreceding, 0)
    early = F.col("r") < longest
    x = x.select("*", F.sum("cents").over(so_far).alias("total"),
                 F.collect_list(F.when(early, F.col("cents"))).over(so_far).alias("first_cents"))
    ages = sorted({n // 2 for n in lengths} | set(lengths))
    x = x.selectExpr(
        "*", *[f"lag(total, {k}, 0L) OVER (PARTITION BY symbol, part ORDER BY r) AS total{k}" for k in ages],
        f"if(r < {longest}, {warmup_sql(lengths, 'r', 'first_cents', warmup)}, null) AS early")
    return x.where("part = chunk").selectExpr(
        "symbol", "increment", "price", "zero", "traded", "cents", "r", "t",
        *[f"if(r < {n}, early[{i}], total - 2 * total{n // 2} + total{n}) AS {divisor_column(n)}"
          for i, n in enumerate(lengths)])


def series_divisors(quotes: DataFrame, lengths: Sequence[int] = DIVISOR_LENGTHS,
                    warmup: str = "replay", bucket_bits: int = DEFAULT_BUCKET_BITS,
                    chunk_rows: int = DEFAULT_CHUNK_ROWS, numbered: DataFrame | None = None
                    ) -> DataFrame:
    """Distinct quote rows with their divisors in cents (see ``with_divisors``).
    ``numbered`` may supply the rows of ``number_series`` directly."""
    if numbered is None:
        numbered = number_series(quotes, bucket_bits)
    return with_divisors(numbered, lengths, chunk_rows, warmup)


def expansion_partitions(df: DataFrame) -> int:
    """Partition count for a shuffle that feeds a many-fold expansion.

    Adaptive execution sizes partitions by the bytes it sees before the
    expansion and would merge them into a few tasks; a fixed count keeps the
    expanded work spread out.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def trading_rows(divisors: DataFrame, carry: Sequence[str],
                 chunk_rows: int = DEFAULT_CHUNK_ROWS, partitions: int | None = None) -> DataFrame:
    """Traded rows with the previous traded row's ``carry`` columns
    (``prev_<c>``, null on a series' first traded row) and the next traded
    row's price (``next_cents``, null on its last).

    Rows are partitioned by ``(symbol, part)`` chunks of traded-row numbers;
    one row of halo on each side makes ``lag``/``lead`` exact.  The result
    keeps that partitioning, which later per-signal windows and
    aggregations reuse without another shuffle.
    """
    tr = divisors.where(F.col("traded"))
    x = with_halo(tr, "t", chunk_rows, back=1, ahead=1)
    x = x.repartition(partitions or expansion_partitions(x), "symbol", "part")
    w = "OVER (PARTITION BY symbol, part ORDER BY t)"
    return x.selectExpr("*", *[f"lag({c}) {w} AS prev_{c}" for c in carry],
                        f"lead(cents) {w} AS next_cents").where("part = chunk").drop("chunk")


def traded_chunks(numbered: DataFrame, longest: int, chunk_rows: int, columns: Sequence[str] = (),
                  ahead: int = 0) -> DataFrame:
    """Traded rows by ``(symbol, part)``, each chunk with the rows that the
    divisors of its own rows and of the traded row before them reach back to.

    Only prices move, and a task finds the divisors itself (``divisors_of``).
    Rows without a price count as 0 there and need not come along.  ``own``
    tells a chunk's rows from the copies; ``columns`` is SQL of further columns."""
    x = with_halo(numbered.where("traded"), "t", chunk_rows, longest, ahead)
    x = x.selectExpr("symbol", "part", "part = chunk AS own", "t", "r", "cents", *columns)
    return x.repartition(expansion_partitions(x), "symbol", "part")


def divisor_table(quotes: DataFrame, warmup: str = "replay", **kw) -> DataFrame:
    """One row per distinct quote row: symbol, increment, price and the ten
    split moving averages ``d2`` ... ``d20`` in price units."""
    d = series_divisors(quotes, DIVISOR_LENGTHS, warmup, **kw)
    return d.select("symbol", "increment", "price",
                    *[from_cents(F.col(divisor_column(n))).alias(divisor_column(n))
                      for n in DIVISOR_LENGTHS])


def split_ma(quotes: DataFrame, n: int = 10, warmup: str = "replay", **kw) -> DataFrame:
    """Split moving average of one even length over every series: one row
    per distinct quote row with ``divisor`` in price units."""
    check_length(n)
    d = series_divisors(quotes, [n], warmup, **kw)
    return d.select("symbol", "increment", "price",
                    from_cents(F.col(divisor_column(n))).alias("divisor"))


def ordered_preview(quotes: DataFrame, k: int = 20, warmup: str = "replay", **kw) -> DataFrame:
    """The first ``k`` rows of the divisor table in (symbol, increment) order.

    The ``k``-th pair bounds them, so only rows up to it are read again and
    de-duplicated.  Their divisors depend on earlier rows of their own symbol,
    which are among the ``k`` rows too."""
    if k < 0:
        raise ValueError("k must be non-negative")
    pairs = first_pairs(quotes, int(k))
    if not pairs:
        return divisor_table(quotes.where(F.lit(False)), warmup, **kw)
    symbol = F.lit(pairs[-1][0]).cast("string")
    head = quotes.where((F.col("symbol").isNull() | (F.col("symbol") <= symbol)) & (_pair() <= _pair(pairs[-1])))
    head = head.select("symbol", "increment", "price", "zero").dropDuplicates(["symbol", "increment"])
    return divisor_table(head, warmup, **kw).orderBy("symbol", "increment")


def _pair(values: tuple | None = None) -> Column:
    """The row's (symbol, increment), or the given one, as a value that sorts nulls first."""
    symbol, increment = (F.col("symbol"), F.col("increment")) if values is None else map(F.lit, values)
    return F.struct(symbol.cast("string").alias("symbol"), increment.cast("long").alias("increment"))


def first_pairs(quotes: DataFrame, k: int) -> list[tuple]:
    """The ``k`` smallest distinct (symbol, increment) pairs.

    Every task keeps its smallest rows and no more than ``k`` rows move.  Copies
    of a row can take the place of others; then the search goes on behind the
    last pair found, which is rarely needed more than once."""
    found: list[tuple] = []
    rest = quotes.select("symbol", "increment")
    while len(found) < k:
        rows = rest.orderBy("symbol", "increment").limit(k - len(found)).collect()
        if not rows:
            break
        found += dict.fromkeys(map(tuple, rows))
        rest = quotes.select("symbol", "increment").where(_pair() > _pair(found[-1]))
    return found
