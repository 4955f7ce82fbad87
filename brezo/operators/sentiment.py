"""Lexicon-based polarity of posts.

A lexicon file lists ``word polarity`` lines; the last entry for a word
wins.  Posts are tokenized, every token equal to a lexicon word is a hit,
and the post is P, N or NONE by the larger count.  The lexicon is a small
reference table: it is broadcast after a size check and joined to the
exploded tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brezo.operators.text import distinct_posts, post_tokens
from brezo.session import checked_broadcast

POSITIVE = "positive"


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """(line_no, line) of a lexicon text file, numbered from 1 in file
    order.  A lexicon is read whole (it is a small reference file)."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split("value", r"\r?\n")).alias("i", "line")).select(
        (F.col("i") + 1).cast("long").alias("line_no"), "line")


def scan_lexicon(lines: DataFrame) -> DataFrame:
    """(word, polarity) with comments, blank and malformed lines skipped and
    the line with the greatest number winning for a repeated word."""
    t = F.regexp_replace("line", r"^\s+|\s+$", "")
    parts = F.split(t, r"\s+")
    usable = lines.select("line_no", t.alias("t"), parts.alias("p")).where(
        (F.col("t") != "") & ~F.col("t").startswith("#") & (F.size("p") == 2)
    )
    return usable.groupBy(F.col("p")[0].alias("word")).agg(
        F.max_by(F.col("p")[1], F.col("line_no")).alias("polarity"))


def lexicon_sentiment(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(Id, pos_hits, neg_hits, prediction) for every distinct post."""
    lex = checked_broadcast(lexicon.select(F.col("word").alias("token"), "polarity"))
    toks = distinct_posts(posts, ["Id", "Texto"]).select(
        "Id", F.explode_outer(post_tokens(F.col("Texto"))).alias("token"))
    hits = toks.join(lex, "token", "left").groupBy("Id").agg(
        F.count_if(F.col("polarity") == POSITIVE).cast("int").alias("pos_hits"),
        F.count_if(F.col("polarity").isNotNull() & (F.col("polarity") != POSITIVE))
        .cast("int").alias("neg_hits"),
    )
    pred = (
        F.when(F.col("pos_hits") > F.col("neg_hits"), F.lit("P"))
        .when(F.col("neg_hits") > F.col("pos_hits"), F.lit("N"))
        .otherwise(F.lit("NONE"))
    )
    return hits.select("Id", "pos_hits", "neg_hits", pred.alias("prediction"))


def labelled_predictions(posts: DataFrame, predictions: DataFrame) -> DataFrame:
    """(Id, label, predicted) for posts with a sentiment label."""
    labelled = distinct_posts(posts, ["Id", "Sentimiento"]).where(
        F.col("Sentimiento").isNotNull()).select(
        "Id", F.col("Sentimiento").alias("label"))
    return labelled.join(predictions.select("Id", F.col("prediction").alias("predicted")), "Id")
