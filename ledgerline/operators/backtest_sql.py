"""DuckDB SQL stating the results of the price, signal and backtest queries.

These are independent formulations used by the tests: whole-series windows
and self-joins instead of chunks, the warm-up replay counted position by
position, and a plain ``lag`` over each full series for the trades.  They
run over views named after the tables (``quotes``).
"""

from __future__ import annotations

from ledgerline.functions.systems import (
    DIVISOR_LENGTHS, default_signals, default_systems, make_system)

# Distinct rows numbered within their symbol, prices in exact cents (0 when
# missing), and every divisor d of every length n in long form.
_DIVISORS_CTE = """
q AS (SELECT DISTINCT symbol, increment, price, zero FROM quotes),
s AS (
  SELECT symbol, increment, price, zero,
         row_number() OVER (PARTITION BY symbol ORDER BY increment) AS r,
         (price IS NOT NULL AND NOT isnan(price)) AS traded,
         CASE WHEN price IS NULL OR isnan(price) THEN 0
              ELSE CAST(round(price * 100) AS BIGINT) END AS c
  FROM q),
lens AS (SELECT n, n // 2 AS h FROM (SELECT unnest(range(2, 21, 2)) AS n)),
full_d AS (
  SELECT a.symbol, a.r, l.n,
         SUM(CASE WHEN a.r - b.r < l.h THEN b.c ELSE -b.c END) AS d
  FROM s a JOIN lens l ON a.r >= l.n
  JOIN s b ON b.symbol = a.symbol AND b.r > a.r - l.n AND b.r <= a.r
  GROUP BY a.symbol, a.r, l.n),
replay AS (
  SELECT k.k, i.i FROM (SELECT unnest(range(1, 20)) AS k) k
  JOIN (SELECT unnest(range(1, 20)) AS i) i ON i.i <= k.k),
warm_d AS (
  SELECT a.symbol, a.r, l.n,
         SUM(CASE WHEN a.r * (a.r + 1) // 2 - (p.k - 1) * p.k // 2 - p.i < l.h THEN b.c
                  WHEN a.r * (a.r + 1) // 2 - (p.k - 1) * p.k // 2 - p.i < l.n THEN -b.c
                  ELSE 0 END) AS d
  FROM s a JOIN lens l ON a.r < l.n AND a.r * (a.r + 1) // 2 > l.n
  JOIN replay p ON p.k <= a.r
  JOIN s b ON b.symbol = a.symbol AND b.r = p.i
  GROUP BY a.symbol, a.r, l.n),
div AS (
  SELECT s.symbol, s.increment, s.price, s.zero, s.traded, s.c, s.r, l.n,
         coalesce(f.d, w.d, 0) AS d
  FROM s CROSS JOIN lens l
  LEFT JOIN full_d f ON f.symbol = s.symbol AND f.r = s.r AND f.n = l.n
  LEFT JOIN warm_d w ON w.symbol = s.symbol AND w.r = s.r AND w.n = l.n)
"""


def _weights_values(signals) -> str:
    rows = []
    for s in signals:
        for n in DIVISOR_LENGTHS:
            rows.append(f"('{s.name}', {1 if s.with_zero else 0}, {n}, {s.weight(n)})")
    return ",\n  ".join(rows)


def _signals_cte(signals) -> str:
    return f"""
weights(system, wz, n, w) AS (VALUES
  {_weights_values(signals)}),
sig AS (
  SELECT d.symbol, d.increment, d.price, d.traded, d.c, w.system,
         max(w.wz) * max(d.zero) * 100 + SUM(w.w * d.d) AS signal
  FROM div d JOIN weights w ON w.n = d.n
  GROUP BY d.symbol, d.increment, d.price, d.traded, d.c, w.system)
"""


_TRADES_CTE = """
pos AS (
  SELECT symbol, system, increment, price, c, signal,
         CASE WHEN signal < 0 THEN -1 ELSE 1 END AS position
  FROM sig WHERE traded),
pp AS (
  SELECT *, coalesce(lag(position) OVER (PARTITION BY symbol, system ORDER BY increment), 0)
            AS prev_position
  FROM pos),
ch AS (SELECT * FROM pp WHERE position <> prev_position),
led AS (
  SELECT *, lag(c) OVER (PARTITION BY symbol, system ORDER BY increment) AS entry_c
  FROM ch),
prof AS (
  SELECT *, CASE WHEN prev_position = 0 THEN 0 ELSE prev_position * (c - entry_c) END AS profit
  FROM led)
"""

_STATS_SELECT = """
SELECT symbol, system, 0.0 AS position_price, 0 AS last_position,
       CAST(count(*) FILTER (WHERE profit > 0) AS BIGINT) AS win_count,
       CAST(count(*) FILTER (WHERE profit < 0) AS BIGINT) AS loss_count,
       CAST(count(*) FILTER (WHERE profit = 0) AS BIGINT) AS tie_count,
       CAST(SUM(profit) AS DOUBLE) / 100 AS grand_total
FROM prof GROUP BY symbol, system
"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


_ALL = _signals_cte(default_signals())
_ONE = _signals_cte([make_system([2], [4])])

SPLIT_MA_10_SQL = _with(_DIVISORS_CTE) + """
SELECT symbol, increment, price, CAST(d AS DOUBLE) / 100 AS divisor FROM div WHERE n = 10
"""

DIVISOR_TABLE_SQL = _with(_DIVISORS_CTE) + "SELECT symbol, increment, price, " + ", ".join(
    f"CAST(max(d) FILTER (WHERE n = {n}) AS DOUBLE) / 100 AS d{n}" for n in DIVISOR_LENGTHS
) + "\nFROM div GROUP BY symbol, increment, price\n"

ORDERED_PREVIEW_20_SQL = (
    "SELECT * FROM (" + DIVISOR_TABLE_SQL + ") ORDER BY symbol, increment LIMIT 20")

SYSTEM_SIGNAL_2_VS_4_SQL = _with(_DIVISORS_CTE, _ONE) + """
SELECT symbol, increment, price, system, CAST(signal AS DOUBLE) / 100 AS signal FROM sig
"""

SYSTEM_SWEEP_SQL = _with(_DIVISORS_CTE, _signals_cte(default_systems())) + """
SELECT symbol, increment, price, system, CAST(signal AS DOUBLE) / 100 AS signal FROM sig
"""

SIGNAL_POINTS_SQL = _with(_DIVISORS_CTE, _ALL) + """
SELECT symbol, system, increment, price, CAST(signal AS DOUBLE) / 100 AS signal
FROM sig WHERE traded
"""

POSITIONS_2_VS_4_SQL = _with(_DIVISORS_CTE, _ONE, _TRADES_CTE) + """
SELECT symbol, increment, price, CAST(signal AS DOUBLE) / 100 AS signal,
       CAST(position AS INTEGER) AS position FROM pos
"""

POSITION_CHANGES_2_VS_4_SQL = _with(_DIVISORS_CTE, _ONE, _TRADES_CTE) + """
SELECT symbol, increment, price, CAST(prev_position AS INTEGER) AS prev_position,
       CAST(position AS INTEGER) AS position FROM ch
"""

TRADE_LEDGER_2_VS_4_SQL = _with(_DIVISORS_CTE, _ONE, _TRADES_CTE) + """
SELECT symbol, increment, price, CAST(prev_position AS INTEGER) AS prev_position,
       CAST(position AS INTEGER) AS position, CAST(entry_c AS DOUBLE) / 100 AS entry_price,
       CAST(profit AS DOUBLE) / 100 AS profit,
       CASE WHEN profit > 0 THEN 'win' WHEN profit < 0 THEN 'loss' ELSE 'tie' END AS outcome
FROM prof
"""

BACKTEST_ONE_2_VS_4_SQL = _with(_DIVISORS_CTE, _ONE, _TRADES_CTE) + _STATS_SELECT

BACKTEST_ALL_SQL = _with(_DIVISORS_CTE, _ALL, _TRADES_CTE) + _STATS_SELECT

SYSTEM_LEADERBOARD_SQL = _with(_DIVISORS_CTE, _ALL, _TRADES_CTE) + """,
st AS (""" + _STATS_SELECT + """),
g AS (
  SELECT system, CAST(count(*) AS BIGINT) AS symbols,
         CAST(count(*) FILTER (WHERE grand_total > 0) AS BIGINT) AS profitable_symbols,
         SUM(CAST(round(grand_total * 100) AS BIGINT)) AS cents,
         CAST(SUM(win_count) AS BIGINT) AS wins, CAST(SUM(loss_count) AS BIGINT) AS losses,
         CAST(SUM(tie_count) AS BIGINT) AS ties
  FROM st GROUP BY system)
SELECT system, symbols, profitable_symbols, CAST(cents AS DOUBLE) / 100 AS sum_total,
       CAST(cents AS DOUBLE) / symbols / 100 AS avg_total, wins, losses, ties,
       CAST(1 + (SELECT count(*) FROM g g2 WHERE g2.cents > g.cents) AS INTEGER) AS rank
FROM g
"""

BEST_SYSTEM_PER_SYMBOL_SQL = _with(_DIVISORS_CTE, _ALL, _TRADES_CTE) + """,
st AS (""" + _STATS_SELECT + """)
SELECT symbol, system, grand_total, win_count, loss_count, tie_count FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY grand_total DESC, system) AS k
  FROM st) WHERE k = 1
"""

OPEN_POSITIONS_SQL = _with(_DIVISORS_CTE, _ALL, _TRADES_CTE) + """,
last_change AS (
  SELECT symbol, system, arg_max(position, increment) AS position,
         max(increment) AS entry_increment, arg_max(c, increment) AS entry_c
  FROM ch GROUP BY symbol, system),
last_row AS (
  SELECT symbol, max(increment) AS last_increment, arg_max(c, increment) AS last_c
  FROM s WHERE traded GROUP BY symbol)
SELECT l.symbol, l.system, CAST(l.position AS INTEGER) AS position, l.entry_increment,
       CAST(l.entry_c AS DOUBLE) / 100 AS entry_price, r.last_increment,
       CAST(r.last_c AS DOUBLE) / 100 AS last_price,
       CAST(l.position * (r.last_c - l.entry_c) AS DOUBLE) / 100 AS unrealised
FROM last_change l JOIN last_row r USING (symbol)
"""

DRAWDOWN_BY_SYSTEM_SQL = _with(_DIVISORS_CTE, _ALL, _TRADES_CTE) + """,
run AS (
  SELECT symbol, system, increment,
         SUM(profit) OVER (PARTITION BY symbol, system ORDER BY increment) AS total
  FROM prof),
peaks AS (
  SELECT *, greatest(0, max(total) OVER (PARTITION BY symbol, system ORDER BY increment)) AS peak
  FROM run)
SELECT symbol, system, CAST(count(*) AS BIGINT) AS trades,
       CAST(arg_max(total, increment) AS DOUBLE) / 100 AS grand_total,
       CAST(greatest(0, max(total)) AS DOUBLE) / 100 AS peak_total,
       CAST(greatest(0, max(peak - total)) AS DOUBLE) / 100 AS max_drawdown
FROM peaks GROUP BY symbol, system
"""

WALK_FORWARD_250_SQL = _with(_DIVISORS_CTE, _ALL, _TRADES_CTE) + """,
tr AS (
  SELECT symbol, increment,
         CAST((row_number() OVER (PARTITION BY symbol ORDER BY increment) - 1) // 250 + 1
              AS INTEGER) AS block
  FROM s WHERE traded),
blocks AS (SELECT symbol, block, min(increment) AS first_increment FROM tr GROUP BY symbol, block),
names AS (SELECT DISTINCT system FROM weights),
bp AS (
  SELECT t.symbol, t.block, SUM(p.profit) AS profit, p.system
  FROM prof p JOIN tr t ON t.symbol = p.symbol AND t.increment = p.increment
  GROUP BY t.symbol, t.block, p.system),
grid AS (
  SELECT b.symbol, b.block, b.first_increment, n.system, coalesce(bp.profit, 0) AS profit
  FROM blocks b CROSS JOIN names n
  LEFT JOIN bp ON bp.symbol = b.symbol AND bp.block = b.block AND bp.system = n.system),
best AS (
  SELECT symbol, block, system FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, block ORDER BY profit DESC, system) AS k
    FROM grid) WHERE k = 1)
SELECT g.symbol, g.block, g.first_increment, g.system, CAST(g.profit AS DOUBLE) / 100 AS block_profit
FROM best b JOIN grid g ON g.symbol = b.symbol AND g.block = b.block + 1 AND g.system = b.system
"""

QUOTE_VALIDATION_SQL = """
WITH d AS (SELECT symbol, increment, price, zero, count(*) AS n FROM quotes
           GROUP BY symbol, increment, price, zero),
inc AS (SELECT DISTINCT symbol, increment FROM d),
g AS (SELECT symbol, increment - lag(increment) OVER (PARTITION BY symbol ORDER BY increment) AS step
      FROM inc)
SELECT d.symbol, CAST(SUM(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(SUM(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE price IS NULL OR isnan(price)) AS BIGINT) AS null_prices,
       min(increment) AS first_increment, max(increment) AS last_increment,
       (SELECT CAST(count(*) AS BIGINT) FROM g WHERE g.symbol = d.symbol AND step > 1) AS gaps
FROM d GROUP BY d.symbol
"""
