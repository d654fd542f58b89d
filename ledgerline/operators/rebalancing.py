"""Nightly truck plans that bring bikes back to the stations they left."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.trips import EARTH_RADIUS_KM, dock_need_by_day

_CLOSER = 1e-9  # km by which a way must be shorter to count as shorter


def cheapest_moves(surplus: np.ndarray, shortage: np.ndarray, km: np.ndarray) -> np.ndarray:
    """Bikes from each giver to each taker: as many as possible, over the
    fewest kilometres.

    Bikes are sent one way at a time, always the one that adds the fewest
    kilometres.  A way may take back earlier moves and send those bikes on."""
    moves = np.zeros(km.shape, dtype=np.int64)
    left, wanted = surplus.copy(), shortage.copy()
    givers, takers = np.arange(len(left)), np.arange(len(wanted))
    while left.any() and wanted.any():
        to_giver, to_taker = np.where(left > 0, 0.0, np.inf), np.full(len(wanted), np.inf)
        taken_from, sent_by = np.full(len(left), -1), np.full(len(wanted), -1)
        while True:
            ahead = to_giver[:, None] + km
            best = ahead.argmin(axis=0)
            nearer = ahead[best, takers] < to_taker - _CLOSER
            to_taker[nearer], sent_by[nearer] = ahead[best, takers][nearer], best[nearer]
            back = np.where(moves > 0, to_taker - km, np.inf)
            best = back.argmin(axis=1)
            nearer = back[givers, best] < to_giver - _CLOSER
            if not nearer.any():
                break
            to_giver[nearer], taken_from[nearer] = back[givers, best][nearer], best[nearer]
        taker = np.where(wanted > 0, to_taker, np.inf).argmin()
        bikes, sent, undone, at = wanted[taker], [], [], taker
        while at >= 0:
            giver = sent_by[at]
            sent.append((giver, at))
            at = taken_from[giver]
            if at >= 0:
                undone.append((giver, at))
        bikes = min([bikes, left[giver], *(moves[m] for m in undone)])
        for m in sent:
            moves[m] += bikes
        for m in undone:
            moves[m] -= bikes
        left[giver] -= bikes
        wanted[taker] -= bikes
    return moves


def _distances(a: pd.DataFrame, b: pd.DataFrame) -> np.ndarray:
    """Great-circle distance in km from each station of ``a`` to each of ``b``."""
    lat_a, lon_a, lat_b, lon_b = (np.radians(s.to_numpy()) for s in (a.lat, a.lon, b.lat, b.lon))
    part = (np.sin((lat_a[:, None] - lat_b) / 2) ** 2
            + np.cos(lat_a)[:, None] * np.cos(lat_b) * np.sin((lon_a[:, None] - lon_b) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(part, 1)))


def _night(stations: pd.DataFrame) -> pd.DataFrame:
    stations = stations.sort_values("station_id")
    give, take = stations[stations.drift > 0], stations[stations.drift < 0]
    km = _distances(give, take)
    moves = cheapest_moves(give.drift.to_numpy(), -take.drift.to_numpy(), km)
    g, t = np.nonzero(moves)
    return pd.DataFrame({"day": stations.day.iloc[0], "from_station": give.station_id.to_numpy()[g],
                         "to_station": take.station_id.to_numpy()[t], "bikes": moves[g, t], "distance_km": km[g, t]})


def rebalancing_plan(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """For each night, the bikes that trucks move between stations.

    Stations where more bikes arrived than left that day give the difference,
    those with fewer take it.  As many bikes move as both sides allow, over the
    fewest bike kilometres.  Trips are summed per station and day first, so a
    night is planned from one row a station, and nights side by side."""
    drift = dock_need_by_day(trips, stations).select(
        "station_id", "day", (F.col("arrivals") - F.col("departures")).alias("drift")).where("drift <> 0")
    return drift.join(stations.select("station_id", "lat", "lon"), "station_id").groupBy("day").applyInPandas(
        _night, "day date, from_station bigint, to_station bigint, bikes bigint, distance_km double")
