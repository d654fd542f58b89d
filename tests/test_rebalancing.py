"""Nightly truck plans against every possible plan."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from conftest import rows_of
from ledgerline.operators.rebalancing import cheapest_moves, rebalancing_plan
from ledgerline.operators.trips import dock_need_by_day
from ledgerline.sources import tables


@pytest.mark.parametrize("seed", range(40))
def test_no_plan_drives_less(seed):
    r = np.random.default_rng(seed)
    surplus, shortage = r.integers(1, 4, r.integers(1, 4)), r.integers(1, 3, r.integers(1, 4))
    # Whole kilometres make many plans equally good; a few stations share a place.
    km = r.integers(0, 6, (len(surplus), len(shortage))).astype(float)
    moves = cheapest_moves(surplus, shortage, km)
    assert (moves >= 0).all() and (moves.sum(axis=1) <= surplus).all() and (moves.sum(axis=0) <= shortage).all()
    assert moves.sum() == min(surplus.sum(), shortage.sum())
    give, take = np.repeat(np.arange(len(surplus)), surplus), np.repeat(np.arange(len(shortage)), shortage)
    if len(give) < len(take):
        give, take, km, moves = take, give, km.T, moves.T
    least = min(sum(km[g, t] for g, t in zip(order, take)) for order in set(permutations(give.tolist(), len(take))))
    assert (moves * km).sum() == least


def test_plan_moves_what_each_day_allows(spark, sf0001):
    trips, stations = tables.read_trips(spark, sf0001), tables.read_stations(spark, sf0001)
    plan = rebalancing_plan(trips, stations)
    drift = {(r.day, r.station_id): r.arrivals - r.departures for r in dock_need_by_day(trips, stations).collect()}
    moved, total = Counter(), Counter()
    for r in plan.collect():
        assert r.bikes >= 1 and r.distance_km >= 0
        assert drift[r.day, r.from_station] > 0 > drift[r.day, r.to_station]
        moved[r.day, r.from_station] += r.bikes
        moved[r.day, r.to_station] -= r.bikes
        total[r.day] += r.bikes
    assert all(abs(n) <= abs(drift[k]) for k, n in moved.items())
    for day in {d for d, _ in drift}:
        of_day = [n for (d, _), n in drift.items() if d == day]
        assert total[day] == min(sum(n for n in of_day if n > 0), -sum(n for n in of_day if n < 0))
    again = rebalancing_plan(trips.unionByName(trips).repartition(5), stations)
    assert rows_of(again) == rows_of(plan)
    assert rebalancing_plan(trips.limit(0), stations).count() == 0
