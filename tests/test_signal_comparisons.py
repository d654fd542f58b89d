"""Signals against buying and holding, and against each other."""

from __future__ import annotations

from itertools import combinations

from ledgerline.operators import analytics, trading
from ledgerline.sources import tables
from conftest import rows_of

SMALL = {"bucket_bits": 3, "chunk_rows": 32}


def test_full_profit_is_realised_and_unrealised_profit(spark, sf0001):
    quotes = tables.read_quotes(spark, sf0001)
    got = {r.system: r for r in analytics.buy_and_hold_check(quotes, **SMALL).collect()}
    full = {(r.symbol, r.system): r.grand_total for r in trading.backtest(quotes).collect()}
    for r in analytics.open_positions(quotes).collect():
        full[r.symbol, r.system] += r.unrealised
    held: dict[str, list] = {}
    for r in quotes.where("price IS NOT NULL AND NOT isnan(price)").collect():
        held.setdefault(r.symbol, []).append((r.increment, r.price))
    holding = {s: round(max(p)[1] - min(p)[1], 2) for s, p in held.items()}
    assert len(got) == 144
    for name, r in got.items():
        profits = {s: round(full[s, name], 2) for s in holding}
        assert (r.symbols, r.beaten) == (len(holding), sum(profits[s] > holding[s] for s in holding))
        assert abs(r.full_profit - sum(profits.values())) < 1e-6
        assert abs(r.holding_profit - sum(holding.values())) < 1e-6


def test_agreement_counts_equal_positions(spark, sf0001):
    quotes = tables.read_quotes(spark, sf0001)
    signals = [s for k, s in enumerate(analytics.default_signals()) if k % 20 == 0]
    held: dict[str, dict] = {}
    for r in trading.signal_points(quotes, signals).collect():
        held.setdefault(r.system, {})[r.symbol, r.increment] = r.signal < 0
    want = []
    for a, b in combinations(sorted(held), 2):
        same = sum(held[a][k] == held[b][k] for k in held[a])
        want.append((a, b, len(held[a]), same, round(same / len(held[a]), 6)))
    assert rows_of(analytics.system_agreement(quotes, signals, **SMALL)) == sorted(want, key=repr)
    assert analytics.system_agreement(quotes.where("false"), signals).count() == 0
