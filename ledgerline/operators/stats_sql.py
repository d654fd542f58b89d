"""DuckDB SQL stating the results of the saved-stats questions, over a view
named ``saved_stats``; used by the tests."""

from __future__ import annotations

_VALID = """(colName IS NOT NULL AND positionPrice IS NOT NULL AND lastPosition IS NOT NULL
 AND winCount IS NOT NULL AND lossCount IS NOT NULL AND tieCount IS NOT NULL
 AND grandTotal IS NOT NULL)"""

_RATIO = """CASE WHEN lossCount <> 0 THEN CAST(winCount AS DOUBLE) / lossCount
 WHEN winCount > 0 THEN 'Infinity'::DOUBLE END"""

_ANSWERS = f"""
  max(CASE WHEN {_VALID} THEN {_RATIO} END) AS max_win_loss_ratio,
  max(grandTotal) AS max_grand_total,
  CAST(count(*) FILTER (WHERE {_VALID} AND NOT isnan(grandTotal) AND grandTotal > 0) AS BIGINT) AS profitable,
  CAST(count(*) FILTER (WHERE {_VALID} AND NOT isnan(grandTotal) AND grandTotal < 0) AS BIGINT) AS losing,
  CAST(count(*) FILTER (WHERE {_VALID} AND grandTotal = 0) AS BIGINT) AS flat,
  sum(grandTotal) FILTER (WHERE {_VALID}) AS sum_grand_total,
  avg(grandTotal) FILTER (WHERE {_VALID} AND contains(colName, '20')) AS avg_total_matching,
  avg(grandTotal) FILTER (WHERE {_VALID}) AS avg_total,
  avg(grandTotal) FILTER (WHERE {_VALID} AND NOT contains(colName, '20')) AS avg_total_not_matching
"""

VALID_STATS_SQL = f"SELECT * FROM saved_stats WHERE {_VALID}"

STATS_QUESTIONS_SQL = f"SELECT {_ANSWERS} FROM saved_stats"

STATS_QUESTIONS_BY_RUN_SQL = (
    f"SELECT run_id, symbol, {_ANSWERS} FROM saved_stats GROUP BY run_id, symbol")

MAX_WIN_LOSS_RATIO_SQL = f"SELECT max_win_loss_ratio FROM ({STATS_QUESTIONS_SQL})"
MAX_GRAND_TOTAL_SQL = "SELECT max(grandTotal) AS max_grand_total FROM saved_stats"
COUNT_PROFITABLE_SQL = f"SELECT profitable FROM ({STATS_QUESTIONS_SQL})"
COUNT_LOSING_SQL = f"SELECT losing FROM ({STATS_QUESTIONS_SQL})"
COUNT_FLAT_SQL = f"SELECT flat FROM ({STATS_QUESTIONS_SQL})"
SUM_GRAND_TOTAL_SQL = f"SELECT sum_grand_total FROM ({STATS_QUESTIONS_SQL})"
AVG_TOTAL_MATCHING_20_SQL = f"SELECT avg_total_matching AS avg_total FROM ({STATS_QUESTIONS_SQL})"
AVG_TOTAL_SQL = f"SELECT avg_total FROM ({STATS_QUESTIONS_SQL})"
AVG_TOTAL_NOT_MATCHING_20_SQL = (
    f"SELECT avg_total_not_matching AS avg_total FROM ({STATS_QUESTIONS_SQL})")


STATS_REPORT_SQL = f"""
WITH v AS (SELECT *, {_RATIO} AS wl,
  CASE WHEN winCount <> 0 THEN CAST(lossCount AS DOUBLE) / winCount
       WHEN lossCount > 0 THEN 'Infinity'::DOUBLE END AS lw
  FROM saved_stats WHERE {_VALID})
SELECT run_id, symbol, colName AS system, CAST(winCount AS BIGINT) AS win_count,
  CAST(lossCount AS BIGINT) AS loss_count, CAST(tieCount AS BIGINT) AS tie_count,
  grandTotal AS grand_total, wl AS win_loss, lw AS loss_win
FROM v
"""
