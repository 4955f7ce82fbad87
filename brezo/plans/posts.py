"""Text jobs bound to the stored ``posts`` and ``polarity_lexicon`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brezo.functions import patterns as PT
from brezo.operators import evaluate as EV
from brezo.operators import sentiment as S
from brezo.operators import text as TX
from brezo.session import new_work_dir, read_table
from brezo.sources.writers import write_token_lines

HASHTAG_GROUP = r"#([\p{L}\p{N}_-]+)"
MASKED_WORD, MASK = "que", "---"
PERSON_FIRST, PERSON_LAST = "ana", "usuario"
# Emoji names used for the posts: thumbs up, grinning face, flag of Spain.
EMOJI_NAMES = [("👍", "pulgar_arriba"), ("😀", "cara_sonriente"), ("🇪🇸", "bandera_españa")]


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.texts(_posts(spark, data_dir))


def _names(spark: SparkSession) -> list[tuple[str, str]]:
    return TX.emoji_name_pairs(spark.createDataFrame(EMOJI_NAMES, "emoji string, name string"))


def extract_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.extract_matches(_texts(spark, data_dir), HASHTAG_GROUP, "all")


def word_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.word_inventory(_texts(spark, data_dir))


def mask_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.mask_word(_texts(spark, data_dir), MASKED_WORD, MASK)


def extract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.extract_dates(_texts(spark, data_dir))


def find_name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.find_name_mentions(_texts(spark, data_dir), PERSON_FIRST, PERSON_LAST)


def elongated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.elongated_words(_texts(spark, data_dir))


def squeeze_elongation(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.squeeze_elongation(_texts(spark, data_dir))


def censored_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.censored_words(_texts(spark, data_dir))


def emoji_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.emoji_counts(_texts(spark, data_dir))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every post; also written one per line in Id, pos order."""
    tokens = TX.tokenize_corpus(_texts(spark, data_dir))
    write_token_lines(tokens, new_work_dir(spark, "corpus_tokens"), ["Id", "pos"], "token")
    return tokens


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.tokenize_posts(_texts(spark, data_dir))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.remove_stopwords(TX.tokenize_posts(_texts(spark, data_dir)), PT.SPANISH_STOPWORDS)


def emoji_to_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.emoji_to_words(_posts(spark, data_dir), _names(spark))


def clean_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TX.clean_posts(_posts(spark, data_dir), _names(spark), PT.SPANISH_STOPWORDS)


def _labelled_ids(posts: DataFrame) -> DataFrame:
    labelled = TX.distinct_posts(posts, ["Id", "Sentimiento"])
    return labelled.where(F.col("Sentimiento").isNotNull()).select("Id")


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = _posts(spark, data_dir)
    clean = TX.clean_posts(posts, _names(spark), PT.SPANISH_STOPWORDS)
    return TX.bag_of_words(clean, _labelled_ids(posts))


def scan_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.scan_lexicon(read_table(spark, data_dir, "polarity_lexicon"))


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.lexicon_sentiment(_posts(spark, data_dir), scan_lexicon(spark, data_dir))


def _lexicon_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.labelled_predictions(_posts(spark, data_dir), lexicon_sentiment(spark, data_dir))


def lexicon_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.confusion_matrix(_lexicon_pairs(spark, data_dir))


def lexicon_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.classification_report(_lexicon_pairs(spark, data_dir))


def lexicon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.accuracy(_lexicon_pairs(spark, data_dir))


def char_ngram_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Character 2- to 4-gram TF-IDF weights of the cleaned posts over the
    10,000 most frequent grams of the labelled posts."""
    posts = _posts(spark, data_dir)
    clean = TX.clean_posts(posts, _names(spark), PT.SPANISH_STOPWORDS)
    return TX.char_ngram_tfidf(clean, _labelled_ids(posts), 2, 4, 10_000)
