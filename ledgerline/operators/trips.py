"""Bike-share trip queries.

Every trips row counts, repeated rows included.  Dates are text in local
time, ``M/d/yyyy H:mm``.  Aggregations run before joins wherever the join
only labels the result (station names, coordinates), so the trip table is
reduced map-side and a hot station only adds to one partial sum per task.
The station table is a dimension; joins against it are left to adaptive
execution, which broadcasts it from its measured size and falls back to a
shuffle join beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import EXPORT_ORDER, TRIP_COLUMNS

DEFAULT_STATION = "Harbor Ferry Terminal (Pier 2)"
DEFAULT_TRIP_ID = "100123"
EARTH_RADIUS_KM = 6371.0


def day_text(date: Column) -> Column:
    """The day part of a date text: everything before the first space."""
    return F.substring_index(date, " ", 1)


def is_overnight(start: Column | None = None, end: Column | None = None) -> Column:
    """True when both dates are present and their day texts differ."""
    start = F.col("start_date") if start is None else start
    end = F.col("end_date") if end is None else end
    return F.coalesce(day_text(start) != day_text(end), F.lit(False))


def start_time(date: Column | None = None) -> Column:
    """Local start time, without a time zone, parsed from ``M/d/yyyy H:mm``; null if it does not
    match (one- or two-digit month, day and hour, four-digit year,
    two-digit minute)."""
    date = F.col("start_date") if date is None else date
    shaped = date.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$")
    iso = F.regexp_replace(date, r"^(\d+)/(\d+)/(\d+) (\d+):(\d+)$", "$3-$1-$2 $4:$5:00")
    return F.when(shaped, iso.try_cast("timestamp_ntz"))


def ride_date(date: Column | None = None) -> Column:
    return F.to_date(start_time(date))


def by_content(trips: DataFrame) -> DataFrame:
    """Trips with identical ones in the same task.

    Trips rarely repeat, so comparing them before they are dealt out would fill
    a task's memory with nearly all rows of its file.  Dealt out first, each
    task holds one partition of them."""
    return trips.select(*TRIP_COLUMNS).repartition(*TRIP_COLUMNS)


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Each trip once, however often its row is repeated."""
    return by_content(trips).distinct()


def longest_trip(trips: DataFrame) -> DataFrame:
    return trips.agg(F.max("duration").alias("longest_duration"))


def count_from_station(trips: DataFrame, name: str = DEFAULT_STATION) -> DataFrame:
    return trips.where(F.col("start_station") == F.lit(name)).agg(F.count(F.lit(1)).alias("trips"))


def trips_from_station(trips: DataFrame, name: str = DEFAULT_STATION) -> DataFrame:
    return trips.where(F.col("start_station") == F.lit(name)).select(*TRIP_COLUMNS)


def trip_ids(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id")


def subscriber_types(trips: DataFrame, distinct: bool = False) -> DataFrame:
    out = trips.select("subscriber_type")
    return out.distinct() if distinct else out


def overnight_count(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count_if(is_overnight()).alias("overnight_trips"))


def trip_count(trips: DataFrame) -> DataFrame:
    return trips.agg(F.count(F.lit(1)).alias("trip_count"))


def overnight_fraction(trips: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return trips.agg(F.when(n > 0, F.count_if(is_overnight()) / n).alias("overnight_fraction"))


def scaled_duration_sum(trips: DataFrame, factor: int = 2) -> DataFrame:
    """Σ duration × factor, exact in 64-bit integers, returned as a double."""
    return trips.agg(F.sum(F.col("duration") * F.lit(int(factor))).cast("double")
                     .alias("scaled_duration_sum"))


def total_duration(trips: DataFrame) -> DataFrame:
    return trips.agg(F.sum("duration").alias("total_duration"))


def scale_duration(trips: DataFrame, factor: int = 2) -> DataFrame:
    """Every trip with its duration multiplied by ``factor`` (an overflow is
    an error), columns in the export order."""
    scaled = (F.col("duration") * F.lit(int(factor))).cast("long").alias("duration")
    return trips.select(*[scaled if c == "duration" else F.col(c) for c in EXPORT_ORDER])


def _most_frequent(counts: DataFrame, keys: list[str], value: str, count: str) -> DataFrame:
    """Per ``keys``, the ``value`` with the largest ``count``; ties go to the
    smallest value, null after every text.  An aggregation, not a sort."""
    order = F.struct((-F.col(count)).alias("c"), F.col(value).isNull().alias("n"),
                     F.col(value).alias("v"))
    picked = F.min_by(F.struct(F.col(value).alias(value), F.col(count).alias(count)), order)
    out = counts.groupBy(*keys).agg(picked.alias("best"))
    return out.select(*keys, "best.*")


def busiest_zip(trips: DataFrame) -> DataFrame:
    counts = trips.groupBy("zip_code").agg(F.count(F.lit(1)).alias("trips"))
    return _most_frequent(counts, [], "zip_code", "trips")


def busiest_zip_by_station(trips: DataFrame) -> DataFrame:
    counts = (trips.where(F.col("start_terminal").isNotNull())
              .groupBy("start_terminal", "zip_code").agg(F.count(F.lit(1)).alias("trips")))
    return _most_frequent(counts, ["start_terminal"], "zip_code", "trips")


def trip_start_coords(trips: DataFrame, stations: DataFrame, trip_id: str = DEFAULT_TRIP_ID) -> DataFrame:
    """Start-station coordinates of the trip(s) with this id, ignoring case;
    the smallest (lat, lon) when matches differ, no row when none match."""
    wanted = (trips.where(F.lower(F.col("trip_id")) == F.lower(F.lit(trip_id)))
              .select("start_terminal").distinct())
    paired = wanted.join(stations, wanted.start_terminal == stations.station_id)
    best = paired.agg(F.min(F.struct("lat", "lon")).alias("c"))
    return best.where(F.col("c").isNotNull()).select("c.lat", "c.lon")


def duration_by_station(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Total duration per start station name, paired with stations by exact
    name; a name held by k stations counts its trips k times.  Trips are
    summed per name before the join."""
    per_name = (trips.where(F.col("start_station").isNotNull())
                .groupBy("start_station").agg(F.sum("duration").alias("d")))
    holders = stations.groupBy(F.col("name").alias("start_station")).agg(
        F.count(F.lit(1)).alias("k"))
    return per_name.join(holders, "start_station").select(
        "start_station", (F.col("d") * F.col("k")).alias("total_duration"))


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(ride_date().alias("ride_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(is_overnight()).alias("overnight_trips"),
        F.sum("duration").alias("total_duration"))


def hourly_profile(trips: DataFrame) -> DataFrame:
    ts = start_time()
    return (trips.where(ts.isNotNull()).groupBy(F.hour(ts).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg(F.col("duration").cast("double")).alias("avg_duration")))


def station_usage(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station; counts are taken per
    terminal before joining the station table."""
    starts = (trips.where(F.col("start_terminal").isNotNull())
              .groupBy(F.col("start_terminal").cast("long").alias("station_id"))
              .agg(F.count(F.lit(1)).alias("starts")))
    ends = (trips.where(F.col("end_terminal").isNotNull())
            .groupBy(F.col("end_terminal").cast("long").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("ends")))
    out = (stations.select("station_id", "name")
           .join(starts, "station_id", "left").join(ends, "station_id", "left"))
    s = F.coalesce(F.col("starts"), F.lit(0)).cast("long")
    e = F.coalesce(F.col("ends"), F.lit(0)).cast("long")
    return out.select("station_id", "name", s.alias("starts"), e.alias("ends"),
                      (e - s).alias("net"))


def station_pair_flows(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("start_terminal").isNotNull() & F.col("end_terminal").isNotNull())
            .groupBy("start_terminal", "end_terminal")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("total_duration"),
                 F.avg(F.col("duration").cast("double")).alias("avg_duration")))


def overnight_by_station(trips: DataFrame) -> DataFrame:
    out = trips.groupBy("start_station").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(is_overnight()).alias("overnight_trips"))
    return out.withColumn("overnight_fraction",
                          F.col("overnight_trips").cast("double") / F.col("trips"))


def bike_usage(trips: DataFrame) -> DataFrame:
    return trips.groupBy("bike_number").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("duration").alias("total_duration"),
        F.count_if(is_overnight()).alias("overnight_trips"))


def station_name_audit(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips whose start station name differs from the station table's name
    for their terminal (or whose terminal is null or unknown), counted per
    (terminal, name) pair.  Pairs are counted before the join."""
    pairs = trips.groupBy("start_terminal", "start_station").agg(
        F.count(F.lit(1)).alias("trips"))
    names = stations.select(F.col("station_id"), F.col("name").alias("station_name"))
    x = pairs.join(names, pairs.start_terminal == names.station_id, "left")
    flagged = (F.col("start_terminal").isNull() | F.col("station_id").isNull()
               | ~F.col("station_name").eqNullSafe(F.col("start_station")))
    return x.where(flagged).select("start_terminal", "start_station", "station_name", "trips")


def trip_question_job(trips: DataFrame, name: str = DEFAULT_STATION, factor: int = 2) -> DataFrame:
    """The main trip answers in one row: one aggregation pass for the totals
    and one grouped count for the busiest zip code (a scalar subquery)."""
    n = F.count(F.lit(1))
    totals = trips.agg(
        F.max("duration").alias("longest_duration"),
        F.count_if(F.col("start_station") == F.lit(name)).alias("station_trips"),
        F.count_if(is_overnight()).alias("overnight_trips"),
        n.alias("trip_count"),
        F.when(n > 0, F.count_if(is_overnight()) / n).alias("overnight_fraction"),
        F.sum(F.col("duration") * F.lit(int(factor))).cast("double").alias("scaled_duration_sum"),
        F.sum("duration").alias("total_duration"))
    top_zip = busiest_zip(trips).select("zip_code").scalar()
    return totals.select("*", top_zip.alias("busiest_zip"))


TRIP_CHECKS = ("repeated_row", "null_start_date", "null_end_date", "unknown_start_terminal",
               "unknown_end_terminal", "negative_duration", "name_mismatch",
               "bad_subscriber_type")


def trip_validation(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Data-quality counts, one row per check (all eight always present).

    Trip-only checks are one aggregation; checks against the station table
    first count trips per terminal (and start name), then join those small
    counts to the stations, never the trip rows themselves."""
    per_row = trips.agg(
        F.count_if(F.col("start_date").isNull()).alias("null_start_date"),
        F.count_if(F.col("end_date").isNull()).alias("null_end_date"),
        F.count_if(F.col("duration") < 0).alias("negative_duration"),
        F.count_if(~F.coalesce(F.col("subscriber_type").isin("Subscriber", "Customer"),
                               F.lit(False))).alias("bad_subscriber_type"))
    repeats = by_content(trips).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("repeated_row"))
    ids = stations.select(F.col("station_id").alias("sid"), F.col("name").alias("sname"))
    starts = trips.groupBy("start_terminal", "start_station").agg(F.count(F.lit(1)).alias("n"))
    starts = starts.join(ids, starts.start_terminal == ids.sid, "left").agg(
        F.coalesce(F.sum(F.when(F.col("sid").isNull(), F.col("n"))), F.lit(0))
        .alias("unknown_start_terminal"),
        F.coalesce(F.sum(F.when(F.col("sid").isNotNull()
                                & ~F.col("sname").eqNullSafe(F.col("start_station")), F.col("n"))),
                   F.lit(0)).alias("name_mismatch"))
    ends = trips.groupBy("end_terminal").agg(F.count(F.lit(1)).alias("n"))
    ends = ends.join(ids, ends.end_terminal == ids.sid, "left").agg(
        F.coalesce(F.sum(F.when(F.col("sid").isNull(), F.col("n"))), F.lit(0))
        .alias("unknown_end_terminal"))
    row = per_row.select("*", repeats.scalar().alias("repeated_row"), ends.scalar().alias("unknown_end_terminal"),
                         starts.select(F.struct("*")).scalar().alias("starts")).select("*", "starts.*")
    checks = [F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("violations")) for c in TRIP_CHECKS]
    return row.select(F.explode(F.array(*checks)).alias("c")).select("c.*")


def dock_need_by_day(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Docks that each station needed on each day, against its dock count.

    A trip takes a bike at its start minute and brings one at its end minute;
    the balance starts each day at 0 and docks_needed is its range.  Identical
    trips count once, and an event without a readable time or a known
    terminal is left out.  Events are summed per minute first, so a station's
    day is a window of at most 1,440 rows."""
    events = F.array(
        F.struct(F.col("start_terminal").alias("terminal"), start_time().alias("minute"), F.lit(1).alias("left")),
        F.struct(F.col("end_terminal").alias("terminal"), start_time(F.col("end_date")).alias("minute"),
                 F.lit(0).alias("left")))
    minutes = (distinct_trips(trips).select(F.explode(events).alias("e")).select("e.*")
               .where(F.col("terminal").isNotNull() & F.col("minute").isNotNull())
               .groupBy(F.col("terminal").cast("long").alias("station_id"), "minute")
               .agg(F.sum("left").alias("departures"), F.sum(1 - F.col("left")).alias("arrivals"))
               .withColumn("day", F.to_date("minute")))
    so_far = Window.partitionBy("station_id", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    days = (minutes.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(so_far))
            .groupBy("station_id", "day")
            .agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"),
                 F.least(F.min("balance"), F.lit(0)).cast("long").alias("lowest"),
                 F.greatest(F.max("balance"), F.lit(0)).cast("long").alias("highest")))
    needed = F.col("highest") - F.col("lowest")
    return days.join(stations.select("station_id", "dockcount"), "station_id").select(
        "station_id", "day", "departures", "arrivals", "lowest", "highest", needed.alias("docks_needed"),
        (needed > F.col("dockcount")).alias("over_capacity"))


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Bikes moved between rides: a bike's next trip starts at another
    terminal than its last one ended.

    One row per pair of terminals with the moves and the distinct bikes moved.
    Identical trips count once; trips without a bike or a readable start are
    left out, and none is counted where either terminal is null.  Rides are
    ordered within a bike's day; a table with one row per bike and day links
    the days, so a bike with very many trips is spread over tasks."""
    rides = (distinct_trips(trips).withColumn("time", start_time())
             .where(F.col("bike_number").isNotNull() & F.col("time").isNotNull())
             .select("bike_number", F.to_date("time").alias("day"), "start_terminal", "end_terminal",
                     F.struct("time", "trip_id", "start_terminal", "end_terminal").alias("place")))
    within = Window.partitionBy("bike_number", "day").orderBy("place")
    same_day = rides.select("bike_number", F.lag("end_terminal").over(within).alias("from_terminal"),
                            F.col("start_terminal").alias("to_terminal"))
    days = rides.groupBy("bike_number", "day").agg(F.min_by("start_terminal", "place").alias("to_terminal"),
                                                   F.max_by("end_terminal", "place").alias("last_end"))
    next_day = days.select(
        "bike_number", F.lag("last_end").over(Window.partitionBy("bike_number").orderBy("day")).alias("from_terminal"),
        "to_terminal")
    return (same_day.unionByName(next_day).where("from_terminal <> to_terminal")
            .groupBy("from_terminal", "to_terminal", "bike_number").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("from_terminal", "to_terminal")
            .agg(F.sum("n").alias("moves"), F.count(F.lit(1)).alias("bikes")))


def join_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips with name, landmark and position (in radians) of both stations,
    as ``start_name`` ... ``end_lon``, and ``distance_km`` between them.

    Terminals bind to ``station_id``; an unknown or null one gives nulls."""
    def side(prefix: str) -> DataFrame:
        return stations.select(
            F.col("station_id").alias(f"{prefix}_terminal"), F.col("name").alias(f"{prefix}_name"),
            F.col("landmark").alias(f"{prefix}_landmark"), F.radians("lat").alias(f"{prefix}_lat"),
            F.radians("lon").alias(f"{prefix}_lon"))

    x = trips.join(side("start"), "start_terminal", "left").join(side("end"), "end_terminal", "left")
    lat = F.sin((F.col("start_lat") - F.col("end_lat")) / 2)
    lon = F.sin((F.col("start_lon") - F.col("end_lon")) / 2)
    part = lat * lat + F.cos("start_lat") * F.cos("end_lat") * (lon * lon)
    return x.withColumn("distance_km", F.asin(F.sqrt(F.when(part > 1, 1.0).otherwise(part))) * (2 * EARTH_RADIUS_KM))


def with_stations(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per distinct trip with the names and towns of its two stations
    and the great-circle distance between them in km (see ``join_stations``)."""
    x = join_stations(distinct_trips(trips), stations)
    return x.select("trip_id", ride_date().alias("ride_date"), "duration", "subscriber_type",
                    "start_terminal", "start_name", "start_landmark", "end_terminal", "end_name", "end_landmark",
                    "distance_km")


def bikes_in_use(trips: DataFrame) -> DataFrame:
    """Bikes under way on each day: the peak, its first minute and the mean
    over the day's 1,440 minutes.

    A trip counts from its start minute up to, not including, its end minute.
    Identical trips count once; trips without two readable dates or that do not
    end after they start are left out.  Starts and ends are summed per minute
    first.  Each day begins with the bikes that earlier days left under way, a
    running sum over one row a day, so days are worked out side by side."""
    rides = (distinct_trips(trips)
             .select(start_time().alias("start"), start_time(F.col("end_date")).alias("end")).where("end > start"))
    changes = (rides.select(F.inline(F.expr("array(struct(start AS time, 1L AS change), struct(end AS time, -1L AS change))")))
               .groupBy("time").agg(F.sum("change").alias("change"))
               .select(F.to_date("time").alias("day"), (F.hour("time") * 60 + F.minute("time")).alias("minute"), "change"))
    days = changes.groupBy("day").agg(F.sum("change").alias("change"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # One row a day; a day without any change takes over what the last one left.
    opening = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("bikes"),
                          (F.coalesce(F.sum("change").over(before), F.lit(0)) + F.col("change")).alias("left"),
                          F.lead("day").over(Window.orderBy("day")).alias("next"))
    quiet = opening.where("left > 0 AND next > date_add(day, 1)").select(
        F.explode(F.expr("sequence(date_add(day, 1), date_sub(next, 1))")).alias("day"), F.col("left").alias("bikes"))
    starts = opening.select("day", "bikes").unionByName(quiet).select("day", F.lit(0).alias("minute"), F.col("bikes").alias("change"))
    level = (changes.unionByName(starts).groupBy("day", "minute").agg(F.sum("change").alias("change")))
    within = Window.partitionBy("day").orderBy("minute")
    level = level.select("day", "minute", F.sum("change").over(within.rowsBetween(Window.unboundedPreceding, 0)).alias("bikes"),
                         (F.lead("minute", 1, 1440).over(within) - F.col("minute")).alias("minutes"))
    return (level.groupBy("day").agg(F.max("bikes").alias("peak"),
                                     F.min_by("minute", F.struct(-F.col("bikes"), "minute")).cast("int").alias("peak_minute"),
                                     (F.sum(F.col("bikes") * F.col("minutes")) / 1440).cast("double").alias("average"))
            .where("peak > 0"))


def merge_trips(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per trip_id of either input.

    ``delivered`` has the trip columns, file_name and line_no; the last of its
    lines (by file name, then line number) replaces a stored trip whole, nulls
    included.  One aggregation, combined in each task before the shuffle."""
    values = F.struct(*[c for c in TRIP_COLUMNS if c != "trip_id"]).alias("trip")
    old = stored.select("trip_id", F.struct(F.lit(0).alias("new"), F.lit("").alias("file_name"),
                                            F.lit(0).cast("long").alias("line_no"), values).alias("version"))
    new = delivered.select("trip_id", F.struct(F.lit(1).alias("new"), "file_name", "line_no", values).alias("version"))
    return (old.unionByName(new).groupBy("trip_id").agg(F.max("version").alias("last"))
            .select("trip_id", "last.trip.*").select(*TRIP_COLUMNS))
