"""Small hand-worked cases, one per rule, on rows built here (the bookings,
streets and posts below are made up for the tests)."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from brezo.functions import time as TM
from brezo.operators import rentals as R
from brezo.operators import text as TX
from brezo.operators import traffic as TR

STREET = "any string, mes string, dia string, hora string, minut string, id string, carrer string, estat string"


def street(estat, dia="1", id_="1", mes="3"):
    return ("2023", mes, dia, "8", "15", id_, "Calle", estat)


def test_unknown_states_and_jam_flags(spark):
    raw = spark.createDataFrame([street(s) for s in ("0", "1", "2", "3", "7", None)], STREET)
    clean = TR.clean_street_states(raw).orderBy("state").collect()
    assert [r["jam"] for r in clean] == [0, 1, 1, 0]
    loss = TR.cleaning_loss(raw).first()
    assert (loss["kept"], loss["removed"]) == (4, 2)
    assert loss["removed_pct"] == pytest.approx(100 / 3)


def test_period_impact_example(spark):
    rows = [street("1", "16"), street("1", "17"), street("0", "10"), street("2", "11")]
    out = TR.period_impact(spark.createDataFrame(rows, STREET), "2023-03-16", "2023-03-19").first()
    assert out["impact"] == pytest.approx(0.25) and out["affected"]


def test_impossible_dates_are_null(spark):
    df = spark.createDataFrame([("2023", "4", "31"), ("2023", "2", "28"), ("x", "1", "1")], "y string, m string, d string")
    got = [r[0] for r in df.select(TM.date_from_parts(F.col("y"), F.col("m"), F.col("d"))).collect()]
    assert got == [None, datetime.date(2023, 2, 28), None]


def test_weekday_numbering(spark):
    df = spark.createDataFrame([(datetime.datetime(2024, 1, 7, 12, 0),)], "ts timestamp_ntz")
    row = df.select(TR.add_weekday(F.col("ts")).alias("mon"), TR.add_weekday(F.col("ts"), "sunday").alias("sun")).first()
    assert (row["mon"], row["sun"]) == (6, 0)


BOOKING = ("countryCode string, created string, duration int, eventId string, eventTime string, "
           "externalId string, itemPrice double, processTime string, resourceId string, "
           "tenantId string, userId string")


def event(eid, res, price=10.0, country="ES", duration=60, time_="2023-01-15T10:00:00.000000000Z",
          created="2023-01-15T10:00:01.000000"):
    return (country, created, duration, eid, time_, None, price, time_, res, "t", "u")


def test_royalty_example(spark):
    events = spark.createDataFrame([event("e1", "r1", 100.0), event("e2", "r1", 50.0),
                                    event("e3", "r2", 100.0), event("e4", "r2", 50.0)], BOOKING)
    resources = spark.createDataFrame(
        [("t", "r1", "A", "c1", "p1", False, "2022"), ("t", "r2", "B", "c1", "p1", True, "2022")],
        "tenant string, id string, name string, categoryId string, providerId string, promotion boolean, created string")
    cats = spark.createDataFrame([("c1", "Casa", 0.12)], "categoryId string, categoryName string, percent double")
    countries = spark.createDataFrame([("ES", "EUR", "Europe/Madrid")], "countryCode string, currency string, timeZone string")
    rates = spark.createDataFrame([("EUR", Decimal("1.100000"))], "currency string, usdPerUnit decimal(18,6)")
    got = {r["resourceId"]: r["amount"] for r in R.monthly_royalties(events, resources, cats, countries, rates).collect()}
    assert got == {"r1": Decimal("19.80"), "r2": Decimal("0.00")}


def test_top_ranking_ties(spark):
    rows = ([event(f"a{i}", "a") for i in range(3)] + [event(f"b{i}", "b") for i in range(3)]
            + [event(f"c{i}", "c") for i in range(5)])
    resources = spark.createDataFrame([("t", x, x.upper(), "k", "p", False, "2022") for x in "abc"],
                                      "tenant string, id string, name string, categoryId string, providerId string, promotion boolean, created string")
    cats = spark.createDataFrame([("k", "Casa", 0.1)], "categoryId string, categoryName string, percent double")
    top = R.daily_top_resources(spark.createDataFrame(rows, BOOKING), resources, cats, n=2)
    assert [r["resourceId"] for r in top.orderBy("position").collect()] == ["c", "a"]


def test_usage_shares_example(spark):
    rows = [event("e1", "a", duration=30), event("e2", "b", duration=10), event("e3", "a", country="PT", duration=60)]
    got = {(r["resourceId"], r["countryCode"]): (r["usagePercentTotal"], r["usagePercentRelativeCountry"])
           for r in R.usage_by_country(spark.createDataFrame(rows, BOOKING)).collect()}
    assert got[("a", "ES")] == pytest.approx((30.0, 75.0))
    assert got[("b", "ES")] == pytest.approx((10.0, 25.0))
    assert got[("a", "PT")] == pytest.approx((60.0, 100.0))


def _posts(spark, *texts):
    return spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "Id string, text string")


def test_text_examples(spark):
    docs = _posts(spark, "Sol y girasol", "del 05/11-2020 al 30-12, no 5/1", "holaaaa calle",
                  "¿Pagó 12,50 el 3 de mayo de 2021, @ana?")
    masked = {r["Id"]: (r["text"], r["masks"]) for r in TX.mask_word(docs, "sol").collect()}
    assert masked["0"] == ("--- y girasol", 1)
    dates = [r["date_text"] for r in TX.extract_dates(docs).where("Id = '1'").orderBy("match_no").collect()]
    assert dates == ["05/11-2020", "30-12"]
    squeezed = {r["Id"]: r["text"] for r in TX.squeeze_elongation(docs).collect()}
    assert squeezed["2"] == "hola calle"
    tokens = [r["token"] for r in TX.tokenize_corpus(docs).where("Id = '3'").orderBy("pos").collect()]
    assert tokens == ["¿", "Pagó", "12,50", "el", "3 de mayo de 2021", ",", "@ana", "?"]


def test_lexicon_rule(spark):
    from brezo.operators import sentiment as S

    # Made-up posts and lexicon words.
    posts = spark.createDataFrame(
        [("1", "bueno bueno malo"), ("2", "malo"), ("3", "bueno malo"), ("4", "nada"), ("5", None)],
        "Id string, Texto string").withColumn("Sentimiento", F.lit(None).cast("string"))
    lexicon = spark.createDataFrame([("bueno", "positive"), ("malo", "negative")], "word string, polarity string")
    got = {r["Id"]: r["prediction"] for r in S.lexicon_sentiment(posts, lexicon).collect()}
    assert got == {"1": "P", "2": "N", "3": "NONE", "4": "NONE", "5": "NONE"}
