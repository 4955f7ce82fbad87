"""Booking lake jobs: landing, registration stores, enrichment and reports.

Bookings arrive as JSON events (one object per event, re-delivered on
retries).  Resources and users arrive as registration documents that may be
re-submitted.  The reports rank resources per day, compute provider royalties
in US dollars and measure usage shares per country or time zone.

Scale notes: the event table is the only large input.  Every report first
reduces it (one row per eventId, then partial aggregates per day or month and
resource) before joining the resource dimension, so a hot resource that holds
a large share of all events is collapsed by map-side aggregation instead of
landing in one join task.  Fixed reference tables (categories, currencies,
rates) are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brezo.functions.time import date_of_utc_text, instant, utc_date, utc_month
from brezo.session import broadcast_below, checked_broadcast

BOOKING_SCHEMA = T.StructType(
    [
        T.StructField("countryCode", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField("duration", T.IntegerType()),
        T.StructField("eventId", T.StringType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField("externalId", T.StringType()),
        T.StructField("itemPrice", T.DoubleType()),
        T.StructField("processTime", T.StringType()),
        T.StructField("resourceId", T.StringType()),
        T.StructField("tenantId", T.StringType()),
        T.StructField("userId", T.StringType()),
    ]
)
BOOKING_COLUMNS = [f.name for f in BOOKING_SCHEMA.fields]

RESOURCE_COLUMNS = ["tenant", "id", "name", "categoryId", "providerId", "promotion", "created"]
USER_COLUMNS = ["id", "tenant", "name", "email", "age", "created"]


# ---------------------------------------------------------------- events


def first_delivery(events: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per eventId: the copy with the earliest ``created`` stamp,
    carrying ``cols`` (default: every column).

    Only the needed columns enter the aggregate, so the scan reads just
    those; the choice is one ``min_by`` per eventId after a single shuffle
    on eventId (copies of an event are few, so no key is hot).
    """
    cols = [c for c in (cols or events.columns) if c not in ("eventId", "created")]
    best = F.min_by(F.struct("created", *cols), F.col("created")).alias("r")
    return events.groupBy("eventId").agg(best).select("eventId", "r.*")


def with_booking_time(events: DataFrame) -> DataFrame:
    """Add ``booking_ts`` (eventTime read with its own offset); drop rows
    whose eventTime is null or not a valid instant."""
    return events.withColumn("booking_ts", instant(F.col("eventTime"))).where(
        F.col("booking_ts").isNotNull()
    )


def normalise_country(col: str = "countryCode") -> F.Column:
    return F.upper(F.trim(F.col(col)))


def land_events(events: DataFrame) -> DataFrame:
    """The rows a landing run stores: one per (ingest_date, eventId).

    ``ingest_date`` is the UTC date of ``created``.  Of several copies of the
    pair the latest ``created`` wins, so a retry on the same day overwrites
    and a retry on a later day lands again under that day.
    """
    dated = events.withColumn("ingest_date", date_of_utc_text(F.col("created")))
    cols = [c for c in BOOKING_COLUMNS if c != "eventId"]
    latest = F.max_by(F.struct(*cols), F.col("created")).alias("r")
    return (
        dated.groupBy("ingest_date", "eventId")
        .agg(latest)
        .select("ingest_date", "eventId", "r.*")
        .select(*BOOKING_COLUMNS, "ingest_date")
    )


def day_resource_counts(events: DataFrame, day: str) -> DataFrame:
    """Distinct events per resource among the events landed on ``day`` (``yyyy-MM-dd``).

    The stamp's leading text is its date, a filter that the scan itself applies;
    a null resourceId forms its own row.
    """
    landed = events.where(F.col("created").startswith(day))
    return landed.groupBy("resourceId").agg(
        F.count_distinct("eventId").alias("events")
    )


# ---------------------------------------------------------------- registrations


def current_resources(registrations: DataFrame) -> DataFrame:
    """Latest registration per resource id: greatest ``created``; ties go to
    the greatest name, then categoryId, then providerId (nulls lowest).

    ``max`` over these keys is associative and idempotent, so merging a
    stored dimension with new registrations equals recomputing from all.
    """
    order = F.struct(
        "created", "name", "categoryId", "providerId", "tenant", "promotion"
    )
    cols = [c for c in RESOURCE_COLUMNS if c != "id"]
    return (
        registrations.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*cols), order).alias("r"))
        .select("id", "r.*")
        .select(*RESOURCE_COLUMNS)
    )


def current_users(registrations: DataFrame) -> DataFrame:
    """Latest registration per user id: greatest ``created``; ties go to the
    greatest email, then name, then age (nulls lowest)."""
    order = F.struct("created", "email", "name", "age", "tenant")
    cols = [c for c in USER_COLUMNS if c != "id"]
    return (
        registrations.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max_by(F.struct(*cols), order).alias("r"))
        .select("id", "r.*")
        .select(*USER_COLUMNS)
    )


def _first_missing(required: list[str], types: dict[str, T.DataType]) -> F.Column:
    """Name of the first required field that is null or blank text."""
    expr = F.lit(None).cast("string")
    for name in reversed(required):
        missing = F.col(name).isNull()
        if isinstance(types[name], T.StringType):
            blank = F.regexp_replace(F.col(name), r"^\s+|\s+$", "") == ""
            missing = missing | blank
        expr = F.when(missing, F.lit(name)).otherwise(expr)
    return expr


def validate_registrations(raw: DataFrame, required: list[str]) -> DataFrame:
    """Add ``missing_field``: the first required field that is absent."""
    types = {f.name: f.dataType for f in raw.schema.fields}
    return raw.withColumn("missing_field", _first_missing(required, types))


def _identity_hash() -> F.Column:
    return F.sha2(F.to_json(F.struct("tenant", "id", "created")), 256)


def ingest_resources(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split resource registrations into (documents, rejects).

    Valid documents carry ``external_id``, a hash of (tenant, id, created):
    equal triples share it and different triples get different ids.  Rejects
    carry the name of the first missing required field.
    """
    required = ["tenant", "id", "name", "categoryId", "providerId", "promotion"]
    checked = validate_registrations(raw, required)
    valid = checked.where(F.col("missing_field").isNull()).select(
        _identity_hash().alias("external_id"), *RESOURCE_COLUMNS
    )
    rejects = checked.where(F.col("missing_field").isNotNull()).select(
        *RESOURCE_COLUMNS, "missing_field"
    )
    return valid, rejects


def ingest_users(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split user registrations into (users, rejects).

    ``external_id`` is the (tenant, id, created) hash plus the copy number
    among rows equal in that triple (ordered by every other column), so it is
    unique across the output and stable over reruns.
    """
    required = ["id", "tenant", "name", "email", "age"]
    checked = validate_registrations(raw, required)
    copy_no = F.row_number().over(
        Window.partitionBy("tenant", "id", "created").orderBy(
            F.col("name").asc_nulls_first(), F.col("email").asc_nulls_first(),
            F.col("age").asc_nulls_first(),
        )
    )
    valid = checked.where(F.col("missing_field").isNull()).select(
        F.concat(_identity_hash(), F.lit("-"), copy_no.cast("string")).alias("external_id"),
        *USER_COLUMNS,
    )
    rejects = checked.where(F.col("missing_field").isNotNull()).select(
        *USER_COLUMNS, "missing_field"
    )
    return valid, rejects


def _reference_problem(bookings: DataFrame, registrations: DataFrame, column: str, problem: str) -> DataFrame:
    """Add what is wrong with the id in ``column``: missing, unknown, late or null.

    Registrations are reduced to the first one of each id.  While these are
    few they go to the bookings, so that an id with a large share of them stays
    spread out; beyond that, adaptive execution splits its part of the join.
    """
    first = registrations.where(F.col("id").isNotNull()).groupBy("id").agg(F.min("created").alias("registered"))
    known = broadcast_below(first.withColumnRenamed("id", column), F.length(column) + 40)
    return bookings.join(known, column, "left").withColumn(
        problem,
        F.when(F.col(column).isNull(), "missing").when(F.col("registered").isNull(), "unknown")
        .when(F.col("registered") > F.col("created"), "late"),
    ).drop("registered")


def audit_references(events: DataFrame, users: DataFrame, resources: DataFrame) -> DataFrame:
    """First-delivered bookings whose user or resource was not registered by then.

    ``missing``: the booking names none; ``unknown``: it was never registered;
    ``late``: it was registered only after the booking landed.
    """
    bookings = first_delivery(events, ["userId", "resourceId"])
    checked = _reference_problem(bookings, users, "userId", "user_problem")
    checked = _reference_problem(checked, resources, "resourceId", "resource_problem")
    faulty = F.col("user_problem").isNotNull() | F.col("resource_problem").isNotNull()
    return checked.where(faulty).select(
        "eventId", "created", "userId", "user_problem", "resourceId", "resource_problem")


# ---------------------------------------------------------------- enrichment


def enrich_bookings(events: DataFrame, resources: DataFrame, categories: DataFrame) -> DataFrame:
    """Each first-delivered booking with its resource's current name,
    provider, promotion, and its category's name and percentage."""
    dim = current_resources(resources).select(
        F.col("id").alias("resourceId"),
        F.col("name").alias("resourceName"),
        "providerId", "promotion", "categoryId",
    )
    cats = checked_broadcast(categories.select("categoryId", "categoryName", "percent"))
    return (
        first_delivery(events, ["resourceId"])
        .select("eventId", "resourceId")
        .join(dim, "resourceId")
        .join(cats, "categoryId")
        .select(
            "eventId", "resourceId", "resourceName", "providerId", "promotion",
            "categoryId", "categoryName", "percent",
        )
    )


def daily_top_resources(
    events: DataFrame, resources: DataFrame, categories: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` most-booked resources per UTC day and category."""
    counts = daily_bookings(first_delivery(events, ["eventTime", "resourceId"]))
    return rank_resources(counts, resources, categories, n)


def daily_bookings(first_deliveries: DataFrame, *by: str) -> DataFrame:
    """Bookings per UTC day and resource (a missing resource has its own row),
    split by the columns ``by`` too."""
    return (
        with_booking_time(first_deliveries)
        .groupBy(*by, utc_date(F.col("booking_ts")).alias("date"), "resourceId")
        .agg(F.count("*").alias("bookings"))
    )


def rank_resources(
    counts: DataFrame, resources: DataFrame, categories: DataFrame, n: int = 10
) -> DataFrame:
    """The ``n`` resources with most ``bookings`` per date and category, with names.

    The counts per (date, resource) meet the current resource dimension and
    the categories; ties on the count go to the smaller resourceId.
    """
    dim = current_resources(resources).select(
        F.col("id").alias("resourceId"), F.col("name").alias("resourceName"), "categoryId"
    ).where(F.col("categoryId").isNotNull())
    cats = checked_broadcast(categories.select("categoryId", "categoryName"))
    ranked = counts.join(dim, "resourceId").join(cats, "categoryId").withColumn(
        "position",
        F.row_number().over(
            Window.partitionBy("date", "categoryId").orderBy(
                F.col("bookings").desc(), F.col("resourceId").asc()
            )
        ),
    )
    return ranked.where(F.col("position") <= n).select(
        F.col("position").cast("int"), "date", "categoryId", "categoryName",
        "resourceId", "resourceName",
    )


# ---------------------------------------------------------------- money


def _cents(price: F.Column) -> F.Column:
    """A double price rounded half up to cents, as an exact decimal."""
    return F.round(price.try_cast("decimal(38,10)"), 2).try_cast("decimal(16,2)")


def convert_to_usd(events: DataFrame, countries: DataFrame, rates: DataFrame) -> DataFrame:
    """Each first-delivered booking's currency, rate and USD amount.

    amountUsd = price rounded to cents x usdPerUnit, exact, 8 decimals.
    """
    zone = checked_broadcast(countries.select("countryCode", "currency"))
    rate = checked_broadcast(rates.select("currency", "usdPerUnit"))
    booked = first_delivery(events, ["countryCode", "itemPrice"]).select(
        "eventId", normalise_country().alias("countryCode"), "itemPrice"
    )
    return (
        booked.join(zone, "countryCode", "left")
        .join(rate, "currency", "left")
        .select(
            "eventId", "countryCode", "currency",
            F.col("usdPerUnit").cast("decimal(18,6)").alias("usdPerUnit"),
            "itemPrice",
            (_cents(F.col("itemPrice")) * F.col("usdPerUnit"))
            .cast("decimal(38,8)").alias("amountUsd"),
        )
    )


def monthly_royalties(
    events: DataFrame,
    resources: DataFrame,
    categories: DataFrame,
    countries: DataFrame,
    rates: DataFrame,
) -> DataFrame:
    """USD owed per (month, provider, resource): takings x category percent.

    Values are summed exactly as decimals per (month, resource, currency
    rate) first; the resource dimension is joined to those partial sums.
    Promoted resources owe 0.00.  A booking with any missing factor adds
    nothing; a group with no present value owes null.
    """
    zone = checked_broadcast(countries.select("countryCode", "currency"))
    rate = checked_broadcast(rates.select("currency", "usdPerUnit"))
    booked = with_booking_time(
        first_delivery(events, ["eventTime", "resourceId", "countryCode", "itemPrice"]))
    usd = (
        booked.where(F.col("resourceId").isNotNull())
        .select(
            utc_month(F.col("booking_ts")).alias("date"),
            "resourceId",
            normalise_country().alias("countryCode"),
            _cents(F.col("itemPrice")).alias("price"),
        )
        .join(zone, "countryCode", "left")
        .join(rate, "currency", "left")
        .groupBy("date", "resourceId")
        .agg(F.sum(F.col("price") * F.col("usdPerUnit")).alias("usd"),
             F.count(F.col("price") * F.col("usdPerUnit")).alias("present"))
    )
    dim = current_resources(resources).select(
        F.col("id").alias("resourceId"), "providerId", "promotion", "categoryId"
    )
    cats = checked_broadcast(
        categories.select(
            "categoryId", F.col("percent").cast("decimal(8,6)").alias("pct")
        )
    )
    # Per resource and month the percent is one value, so the sum of
    # price x rate x percent equals (sum of price x rate) x percent exactly.
    amount = F.round(F.col("usd").cast("decimal(28,8)") * F.col("pct"), 2)
    return (
        usd.join(dim, "resourceId")
        .join(cats, "categoryId", "left")
        .select(
            "date", "providerId", "resourceId",
            F.when(F.col("promotion") == F.lit(True), F.lit(0).cast("decimal(38,2)"))
            .otherwise(F.when(F.col("present") > 0, amount))
            .cast("decimal(38,2)").alias("amount"),
        )
    )


# ---------------------------------------------------------------- usage


def _usage_base(events: DataFrame) -> DataFrame:
    booked = with_booking_time(
        first_delivery(events, ["eventTime", "resourceId", "countryCode", "duration"]))
    return booked.where(
        F.col("resourceId").isNotNull()
        & F.col("countryCode").isNotNull()
        & F.col("duration").isNotNull()
    ).select(
        utc_month(F.col("booking_ts")).alias("date"),
        "resourceId",
        normalise_country().alias("countryCode"),
        "duration",
    )


def usage_shares(seconds: DataFrame, by: str, relative_name: str) -> DataFrame:
    """Shares of ``totalDurationInSec`` per month and per (month, ``by``).

    Denominators are small grouped totals joined back, not windows, so no
    single task has to hold a whole month of rows.
    """
    month_total = seconds.groupBy("date").agg(F.sum("totalDurationInSec").alias("_m"))
    group_total = seconds.groupBy("date", by).agg(F.sum("totalDurationInSec").alias("_g"))

    def pct(den: str) -> F.Column:
        return F.when(
            F.col(den) != 0, F.lit(100.0) * F.col("totalDurationInSec") / F.col(den)
        )

    return (
        seconds.join(month_total, "date")
        .join(group_total, ["date", by])
        .select(
            "date", "resourceId", by,
            pct("_m").cast("double").alias("usagePercentTotal"),
            pct("_g").cast("double").alias(relative_name),
            F.col("totalDurationInSec").cast("bigint"),
        )
    )


def usage_by_country(events: DataFrame) -> DataFrame:
    """Seconds booked per (month, resource, country) and their shares."""
    seconds = _usage_base(events).groupBy("date", "resourceId", "countryCode").agg(
        F.sum("duration").alias("totalDurationInSec")
    )
    return usage_shares(seconds, "countryCode", "usagePercentRelativeCountry")


def usage_by_timezone(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Seconds booked per (month, resource, time zone) and their shares."""
    zones = checked_broadcast(
        countries.where(F.col("timeZone").isNotNull()).select("countryCode", "timeZone")
    )
    seconds = (
        _usage_base(events)
        .join(zones, "countryCode")
        .groupBy("date", "resourceId", "timeZone")
        .agg(F.sum("duration").alias("totalDurationInSec"))
    )
    return usage_shares(seconds, "timeZone", "usagePercentRelativeTz")
