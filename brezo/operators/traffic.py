"""Street traffic jobs over quarter-hour street state readings.

Readings arrive as text columns: year ``any``, month ``mes``, day ``dia``,
hour ``hora``, minute ``minut``, street ``id``, street name ``carrer`` and
state ``estat`` (0 free, 1 dense, 2 congested, 3 closed).  Anything else in
``estat`` is an unknown state.  A reading is a jam when the street is dense
or congested; a closed street is not a jam.

All summaries are single hash aggregates over the readings, so they partial-
aggregate on each task before one small shuffle; per-street and per-day
groups never need a window over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brezo.functions.time import date_from_parts, int_text, local_timestamp

STATE_NAMES = {0: "free", 1: "dense", 2: "congested", 3: "closed", 4: "unknown"}
UNKNOWN_STATE = 4
JAM_STATES = (1, 2)
WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]


def known_state() -> F.Column:
    """The state 0..3 of ``estat`` (trimmed), or null when unknown."""
    s = int_text(F.col("estat"))
    return F.when(s.between(0, 3), s)


def state_name(code: F.Column) -> F.Column:
    """Name of a state code (``create_map`` lookup, null for other codes)."""
    pairs = [x for k, v in STATE_NAMES.items() for x in (F.lit(k), F.lit(v))]
    return F.try_element_at(F.create_map(*pairs), code)


def jam_flag(state: F.Column) -> F.Column:
    return state.isin(*JAM_STATES).cast("int")


def parse_readings(raw: DataFrame) -> DataFrame:
    """Typed readings: state (null when unknown), real date, hour, minute."""
    return raw.select(
        F.col("id").alias("street_id"),
        F.col("carrer").alias("street_name"),
        date_from_parts(F.col("any"), F.col("mes"), F.col("dia")).alias("date"),
        int_text(F.col("hora")).alias("hour"),
        int_text(F.col("minut")).alias("minute"),
        known_state().alias("state"),
        F.col("estat").alias("raw_state"),
    )


def clean_street_states(raw: DataFrame) -> DataFrame:
    """Readings with a known state, typed, named and flagged; repeats kept."""
    p = parse_readings(raw).where(F.col("state").isNotNull())
    return p.select(
        "street_id", "street_name", "date", "hour", "minute",
        local_timestamp(F.col("date"), F.col("hour"), F.col("minute")).alias("ts"),
        "state",
        state_name(F.col("state")).alias("state_name"),
        jam_flag(F.col("state")).alias("jam"),
    )


def jam_readings(raw: DataFrame) -> DataFrame:
    """Readings with a known state and a real date, with their jam flag."""
    p = parse_readings(raw)
    return p.where(F.col("state").isNotNull() & F.col("date").isNotNull()).withColumn(
        "jam", jam_flag(F.col("state"))
    )


def cleaning_loss(raw: DataFrame) -> DataFrame:
    """Rows, kept, removed and the removed percentage, in one pass."""
    known = known_state().isNotNull()
    return raw.agg(
        F.count("*").alias("rows"),
        F.count_if(known).alias("kept"),
        F.count_if(~known).alias("removed"),
    ).select(
        "rows", "kept", "removed",
        F.try_divide(F.lit(100.0) * F.col("removed"), F.col("rows")).alias("removed_pct"),
    )


def state_counts(raw: DataFrame) -> DataFrame:
    """Rows per state code after recoding unknown states to 4, with the
    number of distinct raw values behind each code (null counting once)."""
    code = F.coalesce(known_state(), F.lit(UNKNOWN_STATE))
    return (
        raw.groupBy(code.alias("code"))
        .agg(
            F.count("*").alias("rows"),
            (F.count_distinct("estat") + F.max(F.col("estat").isNull().cast("int")))
            .alias("raw_values"),
        )
        .select(
            F.col("code").cast("int"), state_name(F.col("code")).alias("code_name"),
            "rows", F.col("raw_values").cast("bigint"),
        )
    )


def name_check(raw: DataFrame) -> DataFrame:
    """Distinct ids, names and (id, name) pairs; consistent when all equal.
    Null and empty names each count as a value."""
    return raw.agg(
        F.count_distinct(F.struct("id")).alias("ids"),
        F.count_distinct(F.struct("carrer")).alias("names"),
        F.count_distinct(F.struct("id", "carrer")).alias("pairs"),
    ).withColumn(
        "consistent", (F.col("ids") == F.col("names")) & (F.col("names") == F.col("pairs"))
    )


def rows_missing_state(raw: DataFrame) -> DataFrame:
    """Readings whose state is absent: null, blank or ``NA``."""
    s = F.col("estat")
    return raw.where(s.isNull() | (F.trim(s) == "") | (s == "NA"))


def date_span(raw: DataFrame) -> DataFrame:
    """First and last real date of the readings with a known state."""
    r = jam_readings(raw)
    return r.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
    )


def group_measure(readings: DataFrame, key: F.Column, name: str) -> DataFrame:
    """Readings, jam sum and jam mean per group."""
    return readings.groupBy(key.alias(name)).agg(
        F.count("*").alias("readings"),
        F.sum("jam").cast("bigint").alias("jam_sum"),
        F.avg("jam").alias("jam_mean"),
    )


def jams_by_day(raw: DataFrame) -> DataFrame:
    return group_measure(jam_readings(raw), F.col("date"), "date")


def jams_by_hour(raw: DataFrame) -> DataFrame:
    r = jam_readings(raw).where(F.col("hour").between(0, 23))
    return group_measure(r, F.col("hour"), "hour")


def extreme_group(grouped: DataFrame, order: list[F.Column], n: int = 1) -> DataFrame:
    """The first ``n`` groups in ``order`` (a top-k, not a full sort)."""
    return grouped.orderBy(*order).limit(n)


def worst_jam_day(raw: DataFrame) -> DataFrame:
    """The date with the greatest jam sum; the earliest date wins a tie."""
    by_day = jams_by_day(raw)
    return extreme_group(by_day, [F.col("jam_sum").desc(), F.col("date").asc()]).select(
        "date", "jam_sum"
    )


def worst_jam_street(raw: DataFrame) -> DataFrame:
    """The street name with the greatest jam sum and the one with the
    greatest jam mean; ties to the smallest name, null last."""
    by_street = group_measure(jam_readings(raw), F.col("street_name"), "street_name")
    name_order = F.col("street_name").asc_nulls_last()
    top_sum = extreme_group(by_street, [F.col("jam_sum").desc(), name_order]).select(
        F.lit("sum").alias("measure"), "street_name", F.col("jam_sum").cast("double").alias("value")
    )
    top_mean = extreme_group(by_street, [F.col("jam_mean").desc(), name_order]).select(
        F.lit("mean").alias("measure"), "street_name", F.col("jam_mean").alias("value")
    )
    return top_sum.unionByName(top_mean)


def weekday_jam_extremes(raw: DataFrame) -> DataFrame:
    """Worst and best weekday by jam sum; ties to the first day from Sunday."""
    r = jam_readings(raw)
    by_day = r.groupBy(F.dayofweek("date").alias("dow")).agg(
        F.sum("jam").cast("bigint").alias("jam_sum")
    )
    # dayofweek counts Sunday = 1 ... Saturday = 7, and 2023-01-01 was a
    # Sunday, so day ``dow`` of January 2023 carries that weekday's name.
    name = F.lower(F.date_format(F.make_date(F.lit(2023), F.lit(1), F.col("dow")), "EEEE"))
    worst = extreme_group(by_day, [F.col("jam_sum").desc(), F.col("dow")])
    best = extreme_group(by_day, [F.col("jam_sum").asc(), F.col("dow")])

    def labelled(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), F.initcap(name).alias("weekday"), "jam_sum")

    return labelled(worst, "worst").unionByName(labelled(best, "best"))


def hour_weekday_matrix(raw: DataFrame, spark: SparkSession) -> DataFrame:
    """24 rows (hours) by 7 weekday columns of jam totals; empty cells 0."""
    r = jam_readings(raw).where(F.col("hour").between(0, 23))
    weekday = F.lower(F.date_format("date", "EEEE"))
    cells = (
        r.withColumn("weekday", weekday)
        .groupBy("hour")
        .pivot("weekday", WEEKDAYS)
        .agg(F.sum("jam"))
    )
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return hours.join(cells, "hour", "left").select(
        "hour", *[F.coalesce(F.col(d), F.lit(0)).cast("bigint").alias(d) for d in WEEKDAYS]
    )


def period_impact(raw: DataFrame, start: str, end: str) -> DataFrame:
    """Per street: mean jam over all readings minus the mean outside the
    inclusive period; affected when positive."""
    r = jam_readings(raw)
    inside = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    g = r.groupBy("street_id").agg(
        F.avg("jam").alias("mean_all"),
        F.avg(F.when(~inside, F.col("jam"))).alias("mean_outside"),
    )
    impact = F.col("mean_all") - F.col("mean_outside")
    return g.select(
        "street_id", "mean_all", "mean_outside", impact.alias("impact"),
        (impact > 0).alias("affected"),
    )


def street_id_edges(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k smallest and k largest whole-number street ids.  Each side is a
    top-k over the distinct ids; ranks are numbered within each side."""
    from pyspark.sql import Window

    t = F.trim(F.col("id"))
    ids = raw.select(
        F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint")).alias("street_id")
    ).where(F.col("street_id").isNotNull()).distinct()
    first = ids.orderBy("street_id").limit(k).withColumn("side", F.lit("first"))
    last = ids.orderBy(F.col("street_id").desc()).limit(k).withColumn("side", F.lit("last"))
    edge = F.when(F.col("side") == "first", F.col("street_id")).otherwise(-F.col("street_id"))
    return first.unionByName(last).select(
        "side",
        F.row_number().over(Window.partitionBy("side").orderBy(edge)).cast("int").alias("rank"),
        "street_id",
    )


def join_on_timestamp(readings: DataFrame, weather: DataFrame,
                      readings_time: tuple[str, str, str],
                      weather_time: tuple[str, str, str]) -> DataFrame:
    """Inner join of hourly readings and weather on the exact local
    timestamp each side spells as date and time texts.

    ``*_time`` is (date column, time column, format of "date time").  Each
    side is parsed with its explicit format; rows that do not parse drop,
    unmatched timestamps vanish, and repeated timestamps multiply, as in any
    inner join.  Adds the weekday (Monday 0) and the date as dd-MM-yyyy.
    """
    r_date, r_time, r_fmt = readings_time
    w_date, w_time, w_fmt = weather_time
    left = readings.withColumn(
        "ts", timestamp_from_strings(F.col(r_date), F.col(r_time), r_fmt)
    ).where(F.col("ts").isNotNull()).drop(r_date, r_time)
    right = weather.withColumn(
        "ts", timestamp_from_strings(F.col(w_date), F.col(w_time), w_fmt)
    ).where(F.col("ts").isNotNull()).drop(w_date, w_time)
    return left.join(right, "ts").withColumn("weekday", add_weekday(F.col("ts"))).withColumn(
        "date_dmy", reformat_date(F.col("ts"), "dd-MM-yyyy"))


def timestamp_from_strings(date_text: F.Column, time_text: F.Column, fmt: str) -> F.Column:
    """Join date and time texts with a space and parse them with an explicit
    format into a local timestamp; text that does not fit gives null."""
    text = F.concat_ws(" ", date_text, time_text)
    # Parse zone-free, so no session time zone can shift a wall-clock time;
    # the guarded branch only sees text that parses.
    parses = F.try_to_timestamp(text, F.lit(fmt)).isNotNull()
    return F.when(parses, F.to_timestamp_ntz(text, F.lit(fmt)))


def add_weekday(ts: F.Column, first: str = "monday") -> F.Column:
    """Weekday number: Monday = 0 by default, or Sunday = 0."""
    if first == "monday":
        return F.weekday(ts)
    return F.dayofweek(ts) - 1


def reformat_date(ts: F.Column, fmt: str) -> F.Column:
    return F.date_format(ts, fmt)


# ---------------------------------------------------------------- episodes

_QUARTERS_PER_DAY = 96


def _quarter_start(quarter: F.Column) -> F.Column:
    """The local time at which a quarter hour, counted from 1970, begins."""
    of_day = quarter % _QUARTERS_PER_DAY
    date = F.date_from_unix_date(F.floor(quarter / _QUARTERS_PER_DAY).cast("int"))
    return local_timestamp(date, F.floor(of_day / 4).cast("int"), (of_day % 4 * 15).cast("int"))


def jam_episodes(raw: DataFrame) -> DataFrame:
    """Each street's unbroken runs of jammed quarter hours.

    A quarter is jammed when any of its readings is; a quarter without a jam
    or without a reading ends the episode, midnight does not.  Readings are
    first reduced to one row per street and jammed quarter (at most 35,136 a
    year), so a street with very many readings is no burden for the window.
    """
    p = parse_readings(raw).where(F.col("state").isin(*JAM_STATES) & F.col("date").isNotNull())
    p = p.where(F.col("hour").between(0, 23) & F.col("minute").between(0, 59))
    quarter = F.unix_date("date") * _QUARTERS_PER_DAY + F.col("hour") * 4 + F.floor(F.col("minute") / 15)
    jammed = p.select("street_id", quarter.alias("quarter")).distinct()
    # Within an unbroken run the quarter and its rank grow together.
    rank = F.row_number().over(Window.partitionBy("street_id").orderBy("quarter"))
    episodes = jammed.withColumn("run", F.col("quarter") - rank).groupBy("street_id", "run").agg(
        F.min("quarter").alias("first"), F.max("quarter").alias("last"), F.count("*").alias("quarters"))
    return episodes.select(
        "street_id", _quarter_start(F.col("first")).alias("start_ts"),
        _quarter_start(F.col("last") + 1).alias("end_ts"), "quarters",
    )
