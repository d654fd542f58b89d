"""Learned models over trips, stations and price series.

The trip model is a least-squares fit on distance, hour and rider type,
corrected by shrunken means of known routes.  The signal model is a ridge
regression whose normal equations are summed per instrument, so only an
11 x 11 system per instrument is solved in a task.  The demand forecast
scales each station's past hours to a coming period.  All hold out data and
are judged on it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.split_ma import divisors_of, warmup_weights
from ledgerline.functions.systems import DIVISOR_LENGTHS, divisor_column
from ledgerline.operators import series, trading
from ledgerline.operators.trips import distinct_trips, join_stations, start_time


def trip_split(trip_id, train_percent: int = 80):
    """'train' or 'test' from a hash of the trip id, so copies of a trip
    always fall on the same side."""
    return F.when(F.pmod(F.hash(trip_id), F.lit(100)) < train_percent, F.lit("train")).otherwise(
        F.lit("test"))


def trip_duration_model(trips: DataFrame, stations: DataFrame, shrink: float = 50.0,
                        train_percent: int = 80) -> DataFrame:
    """Predict each trip's duration from its stations, start hour and rider type.

    Log duration is fitted by least squares on the distance between the
    stations, whether they are the same, the hour and the rider type, which
    serves routes never ridden before.  The shrunken mean residual of the
    (start, end) pair corrects known routes.  Fitted on the training split
    (positive durations); every trip gets a prediction, null where no training
    trip exists.  Columns: trip_id, start_terminal, end_terminal, hour, rider,
    duration, predicted_duration, split."""
    t = join_stations(trips.select("trip_id", "start_terminal", "end_terminal", "duration", "start_date", "subscriber_type"),
                      stations).select(
        "trip_id", "start_terminal", "end_terminal", "duration", F.coalesce("distance_km", F.lit(0.0)).alias("km"),
        F.hour(start_time()).alias("hour"), F.lower(F.trim(F.col("subscriber_type"))).alias("rider"),
        F.col("distance_km").isNotNull().alias("placed"), trip_split(F.col("trip_id"), train_percent).alias("split"))
    numbers = ("concat(array(double(placed), if(placed, ln(km + 0.3), 0D), km, double(placed AND km = 0),"
               " double(coalesce(rider = 'customer', false))),"
               " transform(sequence(0, 23), h -> double(coalesce(hour = h, false))))")
    t = t.withColumn("features", array_to_vector(F.expr(numbers))).withColumn("y", F.log(F.col("duration").cast("double")))
    fit_rows = (F.col("split") == "train") & (F.col("duration") > 0)
    train = t.where(fit_rows)
    columns = ("trip_id", "start_terminal", "end_terminal", "hour", "rider", "duration")
    if train.isEmpty():
        return t.select(*columns, F.lit(None).cast("double").alias("predicted_duration"), "split")
    model = LinearRegression(labelCol="y", predictionCol="base", regParam=1e-4, solver="normal").fit(train)
    t = model.transform(t)
    pair = t.where(fit_rows).groupBy("start_terminal", "end_terminal").agg(
        (F.sum(F.col("y") - F.col("base")) / (F.count(F.lit(1)) + shrink)).alias("b_pair"))
    t = t.join(pair, ["start_terminal", "end_terminal"], "left")
    return t.select(*columns, F.exp(F.col("base") + F.coalesce("b_pair", F.lit(0.0))).alias("predicted_duration"), "split")


def duration_model_error(predictions: DataFrame) -> DataFrame:
    """Mean absolute error of log duration on the held-out split, for the
    model and for the training mean alone."""
    y = F.log(F.col("duration").cast("double"))
    train_mu = predictions.where((F.col("split") == "train") & (F.col("duration") > 0)).agg(
        F.avg(y)).scalar()
    test = predictions.where((F.col("split") == "test") & (F.col("duration") > 0))
    return test.agg(F.avg(F.abs(y - F.log("predicted_duration"))).alias("model_mae"),
                    F.avg(F.abs(y - train_mu)).alias("baseline_mae"),
                    F.count(F.lit(1)).alias("test_trips"))


FEATURES = ["one"] + [divisor_column(n) for n in DIVISOR_LENGTHS]
WEIGHT_COLUMNS = ["w_one"] + [f"w_{divisor_column(n)}" for n in DIVISOR_LENGTHS]


SCORES = pa.schema([*trading.CHUNK_TRADES, *((c, pa.int64()) for c in ("test_rows", "hits", "common_hits", "train_rows")),
                    ("weights", pa.list_(pa.float64()))])
SUMS = [(i, j) for i in range(len(FEATURES)) for j in range(i, len(FEATURES))]
SUM_COLUMNS = [f"xx_{i}_{j}" for i, j in SUMS] + [f"xy_{i}" for i in range(len(FEATURES))]


def _solve(ridge: float):
    k = len(FEATURES)

    def solve(batches):
        for pdf in batches:
            a = np.zeros((len(pdf), k, k))
            for i, j in SUMS:
                a[:, i, j] = a[:, j, i] = pdf[f"xx_{i}_{j}"]
            b = pdf[[f"xy_{i}" for i in range(k)]].to_numpy()
            scale = np.maximum(np.trace(a, axis1=1, axis2=2) / k, 1e-12)
            w = np.linalg.solve(a + (ridge * scale)[:, None, None] * np.eye(k), b[:, :, None])[:, :, 0]
            known = pdf[["symbol", "last_t", "train_end", "train_rows"]].assign(common=np.where(b[:, 0] < 0, -1, 1))
            yield known.assign(weights=list(w))
    return solve


def _features(rows: pa.Table, early: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The features of a chunk's rows, a line each, and the direction of the next
    close, 0 for the last row."""
    cents = rows["cents"].to_numpy()
    divisors = divisors_of(rows["r"].to_numpy(), cents, DIVISOR_LENGTHS, early)
    return np.vstack([np.ones(len(cents)), divisors / series.PRICE_SCALE]), np.sign(np.diff(cents, append=cents[-1:]))


def system_weight_fit(quotes: DataFrame, train_share: float = 0.8, ridge: float = 1e-3, warmup: str = "replay",
                      bucket_bits: int = series.DEFAULT_BUCKET_BITS,
                      chunk_rows: int = series.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Per instrument, fit weights on the ten divisors (plus a constant) that
    predict the direction of the next close (+1 up, -1 down, 0 flat) by ridge
    least squares on the first ``train_share`` of its traded rows, and trade
    the learned signal with the standard rule on the later ones.

    Prices are dealt out by chunk once.  The fit and the score both read them
    there, find the divisors in their tasks and send on only sums.

    Columns: symbol, weights (constant first, then d2 ... d20), train_rows,
    test_rows, test_hit_rate (later rows whose position matches the next
    move), test_common_rate (the same for always holding the direction that
    was commoner in training), win_count, loss_count, tie_count, grand_total
    (trades of the later rows alone)."""
    early = warmup_weights(DIVISOR_LENGTHS, warmup)
    chunk_rows = max(chunk_rows, *DIVISOR_LENGTHS)
    numbered = series.number_distinct(series.distinct_quotes(quotes, bucket_bits), with_length=True)
    rows = series.traded_chunks(numbered, max(DIVISOR_LENGTHS), chunk_rows, [
        "increment", "last_t", f"CAST(floor(last_t * {float(train_share)}D) AS BIGINT) AS train_end"], ahead=1)

    def sums(key: tuple[pa.Scalar, ...], chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("t")
        x, y = _features(chunk, early)
        # The move of the last training row ends on the first later one.
        train = chunk["own"].to_numpy() & (chunk["t"].to_numpy() < chunk["train_end"].to_numpy())
        x, y = x[:, train], y[train]
        xx, xy = x @ x.T, x @ y
        values = [len(y), *(xx[i, j] for i, j in SUMS), *xy]
        return pa.table([[key[0].as_py()], *(chunk[c][:1] for c in ("last_t", "train_end")), *([v] for v in values)],
                        names=["symbol", "last_t", "train_end", "train_rows", *SUM_COLUMNS])

    gram = rows.groupBy("symbol", "part").applyInArrow(
        sums, "symbol string, last_t bigint, train_end bigint, train_rows bigint, " + ", ".join(f"{c} double" for c in SUM_COLUMNS))
    gram = gram.groupBy("symbol").agg(*[F.max(c).alias(c) for c in ("last_t", "train_end")],
                                      *[F.sum(c).alias(c) for c in ("train_rows", *SUM_COLUMNS)])
    fitted = gram.where("train_rows > 0").mapInPandas(
        _solve(ridge), "symbol string, last_t bigint, train_end bigint, train_rows bigint, common int, weights array<double>")
    # An instrument's weights go to each of its chunks with later rows, so that a long series stays spread out.
    fitted = fitted.selectExpr("symbol", f"explode(sequence((train_end - 1) div {chunk_rows}, (last_t - 1) div {chunk_rows})) AS part",
                               "train_rows", "common", "weights")

    def score(key: tuple[pa.Scalar, ...], chunk: pa.Table, model: pa.Table) -> pa.Table:
        if not len(model) or not len(chunk):
            return SCORES.empty_table()
        chunk = chunk.sort_by("t")
        own, t, train_end, last_t, cents, increment = (
            chunk[c].to_numpy() for c in ("own", "t", "train_end", "last_t", "cents", "increment"))
        x, y = _features(chunk, early)
        signal = np.array(model["weights"][0].as_py()) @ x
        later = own & (t > train_end)
        trades = trading.summed_trades(signal[None, :], later, t == train_end + 1, cents, increment, np.zeros_like(t))
        if not len(trades[0]):
            trades = [pa.array([v], a.type) for v, a in zip([0] * 6 + [None] * 5, trades)]
        moves = later & (t < last_t)
        hits = [np.sum(moves), np.sum(np.where(signal < 0, -1, 1)[moves] == y[moves]), np.sum(y[moves] == model["common"][0].as_py())]
        return pa.Table.from_arrays([
            *(pa.array([k.as_py()], k.type) for k in key), *trades, *(pa.array([h], pa.int64()) for h in hits),
            *(model[c].combine_chunks() for c in ("train_rows", "weights"))], schema=SCORES)

    scored = rows.groupBy("symbol", "part").cogroup(fitted.groupBy("symbol", "part")).applyInArrow(
        score, "symbol string, part bigint, sid int, within int, " + ", ".join(f"{c} bigint" for c in SCORES.names[4:-1])
        + ", weights array<double>")
    out = trading.resolve_chunks(scored).groupBy("symbol").agg(
        F.any_value("weights").alias("weights"), F.max("train_rows").alias("train_rows"),
        *[F.sum(c).alias(c) for c in ("test_rows", "hits", "common_hits")], *trading.outcome_sums())
    rate = F.when(F.col("test_rows") > 0, F.col("test_rows"))
    return out.select(
        "symbol", "weights", "train_rows", "test_rows", (F.col("hits") / rate).alias("test_hit_rate"),
        (F.col("common_hits") / rate).alias("test_common_rate"), "win_count", "loss_count", "tie_count",
        series.from_cents(F.col("total_cents")).alias("grand_total"))


def station_demand_forecast(trips: DataFrame, stations: DataFrame, first_day: str = "2026-08-01", days: int = 31,
                            history_days: int = 365, smoothing: float = 5.0) -> DataFrame:
    """Trips expected to leave each station in each hour of the day over a
    period, and those that did.

    A station's daily trips before the period, over the days since its first
    one, are spread over the hours by its own profile, drawn towards the
    profile of all stations as if that had brought ``smoothing`` trips.  Only
    trips before ``first_day`` enter the forecast.  Identical trips count once;
    trips without a readable start are left out."""
    first = F.to_date(F.lit(first_day))
    hours = (distinct_trips(trips).withColumn("time", start_time()).where("time IS NOT NULL")
             .groupBy(F.col("start_terminal").cast("long").alias("station_id"), F.to_date("time").alias("day"),
                      F.hour("time").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    ahead = F.datediff("day", first)
    past, future = (ahead < 0) & (ahead >= -history_days), (ahead >= 0) & (ahead < days)
    # A table of stations and hours, whatever the number of trips.
    found = hours.groupBy("station_id", "hour").agg(
        F.sum(F.when(past, F.col("n"))).alias("before"), F.sum(F.when(future, F.col("n"))).alias("actual"),
        F.max(F.when(past, -ahead)).alias("age"))
    known = stations.select(F.col("station_id").cast("long").alias("station_id"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    x = known.join(found, ["station_id", "hour"], "left").na.fill(0, ["before", "actual", "age"])
    station, hour = Window.partitionBy("station_id"), Window.partitionBy("hour")
    x = x.select("*", F.sum("before").over(station).alias("of_station"), F.max("age").over(station).alias("open_days"),
                 F.sum("before").over(hour).alias("of_hour"))
    x = x.withColumn("share", F.col("of_hour") / F.greatest(F.sum("of_hour").over(station), F.lit(1)))
    profile = (F.col("before") + smoothing * F.col("share")) / (F.col("of_station") + smoothing)
    expected = F.col("of_station") / F.greatest("open_days", F.lit(1)) * days * profile
    return x.select("station_id", "hour", expected.cast("double").alias("expected"), F.col("actual").cast("long").alias("actual"))
