"""Tagged-corpus jobs bound to the stored ``tagged_sentences`` table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brezo.functions.hashing import fold_of
from brezo.operators import corpus as C
from brezo.operators import tagging as TG
from brezo.operators import trigram as TT
from brezo.session import materialize, new_work_dir, read_table

CV_FOLDS = 10
CV_SEED = 42
GAMMA = 0.1


def _sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_sentences")


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.explode_tagged(_sentences(spark, data_dir))


def explode_tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tokens(spark, data_dir)


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_frequencies(_tokens(spark, data_dir))


def word_tag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.word_tag_profile(_tokens(spark, data_dir))


def tag_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.tag_bigrams(_sentences(spark, data_dir))


def lexical_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.lexical_probabilities(_tokens(spark, data_dir))


def reduce_tagset(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.reduce_tagset(_tokens(spark, data_dir))


def _write_report(spark: SparkSession, name: str, values: dict) -> None:
    spark.createDataFrame([(json.dumps(values),)], "report string").write.mode(
        "overwrite").text(new_work_dir(spark, name))


def hmm_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the held-out sentences (ids ending in 0) with a model trained on
    the rest; the token accuracy is written as a report."""
    tokens = _tokens(spark, data_dir).withColumn(
        "side", F.when(F.col("sent_id") % 10 == 0, F.lit("test")).otherwise(F.lit("train"))
    )
    tagged = materialize(
        TG.cross_fit_tag(tokens, "side", decode_folds=["test"], gamma=GAMMA)
        .select("sent_id", "pos", "word", "tag", "predicted")
    )
    acc = TG.token_accuracy(tagged).first()
    _write_report(spark, "hmm_tagger_accuracy", {"tokens": acc["tokens"], "accuracy": acc["accuracy"]})
    return tagged


def tagger_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validation over whole sentences; the mean and sample
    deviation of the fold accuracies are written as a report."""
    tokens = _tokens(spark, data_dir).withColumn("fold", fold_of(F.col("sent_id"), CV_SEED, CV_FOLDS))
    tagged = TG.cross_fit_tag(tokens, "fold", gamma=GAMMA)
    per_fold = materialize(
        TG.token_accuracy(tagged, by=["fold"]).select(
            F.col("fold").cast("int").alias("fold"), "sentences", "tokens", "accuracy"
        )
    )
    summary = per_fold.agg(
        F.avg("accuracy").alias("mean"), F.stddev_samp("accuracy").alias("sd")).first()
    _write_report(spark, "tagger_cross_validation", {"mean": summary["mean"], "stddev": summary["sd"]})
    return per_fold


def trigram_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag the held-out sentences (ids ending in 0) with a trigram tagger
    trained on the rest; the token accuracy is written as a report."""
    tokens = _tokens(spark, data_dir)
    test_side = F.col("sent_id") % 10 == 0
    train, test = tokens.where(~test_side), tokens.where(test_side)
    model = TT.train_trigram(train)
    tagged = materialize(TT.trigram_tag(model, train, test))
    acc = TG.token_accuracy(tagged).first()
    _write_report(spark, "trigram_tagger_accuracy",
                  {"tokens": acc["tokens"], "accuracy": acc["accuracy"], "lambdas": model["lambdas"]})
    return tagged


def lemmatize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary base form of every corpus word, so that inflected forms count as one."""
    tables = [read_table(spark, data_dir, name) for name in ("lemmas", "irregular_forms", "suffix_rules")]
    return C.lemmatize_tokens(_tokens(spark, data_dir), *tables).select("sent_id", "pos", "word", "lemma")
