"""Weights of the split moving average.

For an even length n with h = n/2, on row r of a series (rows numbered
1, 2, ... by ascending increment) with prices p:

    d_n(r) = (p[r-h+1] + ... + p[r]) - (p[r-n+1] + ... + p[r-h])      r >= n

It is a difference of sums; nothing is divided.  On warm-up rows (r < n)
the indicator replays the series' prefixes: it concatenates
p1; p1 p2; ...; p1 ... pr (r(r+1)/2 values) and, when that sequence holds
more than n values, applies the formula to its last n values; otherwise the
value is 0.  So a warm-up value is a fixed combination of the first r prices.

Prices enter as exact integers (cents), so sums never round and signs never
flip; null or NaN prices count as 0.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np

from ledgerline.functions.systems import check_length

WARMUP_MODES = ("replay", "zero")


def replay_weights(n: int, r: int) -> dict[int, int]:
    """Weights of the warm-up value of length ``n`` on row ``r`` (r < n), keyed
    by how many rows back each price lies (0 = the row's own price).

    Built by the rule above: replay the prefixes, keep the last n values,
    add the newest h and subtract the h before them.
    """
    h = n // 2
    replay = [i for k in range(1, r + 1) for i in range(1, k + 1)]
    if len(replay) <= n:
        return {}
    weights: dict[int, int] = {}
    for age, i in enumerate(reversed(replay[-n:])):
        back = r - i
        weights[back] = weights.get(back, 0) + (1 if age < h else -1)
    return {k: w for k, w in weights.items() if w != 0}


def warmup_weights(lengths: Sequence[int], warmup: str = "replay") -> np.ndarray:
    """Weights of the warm-up values as an array [row - 1, length, price - 1]."""
    if warmup not in WARMUP_MODES:
        raise ValueError(f"warmup must be one of {WARMUP_MODES}, got {warmup!r}")
    early = max(lengths) - 1
    weights = np.zeros((early, len(lengths), early), dtype=np.int64)
    if warmup == "replay":
        for i, n in enumerate(lengths):
            for r in range(1, check_length(n)):
                for back, w in replay_weights(n, r).items():
                    weights[r - 1, i, r - 1 - back] = w
    return weights


def divisors_of(r: np.ndarray, cents: np.ndarray, lengths: Sequence[int], early: np.ndarray) -> np.ndarray:
    """Divisors of one stretch of a series, a line for each length.

    ``r`` holds the ascending row numbers and ``cents`` their prices; row numbers
    left out have price 0.  A value is right if the stretch reaches back over its
    whole window.  ``early`` is the result of ``warmup_weights``."""
    total = np.append(0, np.cumsum(cents))
    until = {k: total[np.searchsorted(r, r - k, side="right")] for k in {n // 2 for n in lengths} | set(lengths)}
    out = np.stack([total[1:] - 2 * until[n // 2] + until[n] for n in lengths])
    rows = np.flatnonzero(r <= len(early))
    if len(rows):
        first = np.zeros(len(early), dtype=np.int64)
        first[r[rows] - 1] = cents[rows]
        warming = r[rows] < np.array(lengths)[:, None]
        out[:, rows] = np.where(warming, (early[r[rows] - 1] @ first).T, out[:, rows])
    return out


def warmup_sql(lengths: Sequence[int], row_number: str, prices: str, warmup: str = "replay") -> str:
    """SQL of the warm-up values of all ``lengths`` as one array, in their order.

    ``row_number`` names the row's number in its series and ``prices`` the
    array of the series' prices up to it.  The weights of all lengths and rows
    stand in one literal.  An entry is undefined on rows that have a full window.
    """
    if warmup not in WARMUP_MODES:
        raise ValueError(f"warmup must be one of {WARMUP_MODES}, got {warmup!r}")
    if warmup == "zero":
        return "array(" + ", ".join(["0L"] * len(lengths)) + ")"

    def weights(n: int, r: int) -> str:
        by_age = replay_weights(check_length(n), r) if r < n else {}
        return "array(" + ", ".join(f"{by_age.get(r - i, 0)}L" for i in range(1, r + 1)) + ")"

    rows = ", ".join("array(" + ", ".join(weights(n, r) for n in lengths) + ")" for r in range(1, max(lengths)))
    return (f"transform(get(array({rows}), CAST({row_number} AS INT) - 1),"
            f" w -> aggregate(zip_with(w, {prices}, (a, b) -> a * b), 0L, (s, x) -> s + x))")
