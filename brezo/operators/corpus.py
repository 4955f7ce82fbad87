"""Tagged-corpus statistics over ``word/TAG`` sentences.

Each sentence is one row; tokens are pulled out with array functions on
that row (no Python), so per-sentence work such as tag bigrams never needs
a window over the token table.  Counts are hash aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.session import checked_broadcast

START, END = "<S>", "</S>"
# Pieces are split at their last slash: "1/2/Z" is the word "1/2" tagged "Z".
_PIECE = r"^(.*)/([^/]*)$"


def tagged_pieces(text: F.Column) -> F.Column:
    """The sentence's ``word/TAG`` pieces in order (pieces without a slash
    dropped; runs of white space and padding never make empty pieces)."""
    pieces = F.regexp_extract_all(text, F.lit(r"(\S+)"), 1)
    return F.filter(pieces, lambda p: p.contains("/"))


def _word(p: F.Column) -> F.Column:
    return F.regexp_extract(p, _PIECE, 1)


def _tag(p: F.Column) -> F.Column:
    return F.regexp_extract(p, _PIECE, 2)


def explode_tagged(sentences: DataFrame, id_col: str = "sent_id", text_col: str = "text") -> DataFrame:
    """One row per token: sentence id, 0-based position, word and tag."""
    return sentences.select(
        id_col, F.posexplode(tagged_pieces(F.col(text_col))).alias("pos", "p")
    ).select(
        F.col(id_col).alias("sent_id"), F.col("pos").cast("int"),
        _word(F.col("p")).alias("word"), _tag(F.col("p")).alias("tag"),
    )


def sentence_tags(sentences: DataFrame) -> DataFrame:
    """Per sentence with tokens: its tag sequence as an array."""
    return sentences.select(
        "sent_id", F.transform(tagged_pieces(F.col("text")), _tag).alias("tags")
    ).where(F.size("tags") > 0)


def tag_frequencies(tokens: DataFrame) -> DataFrame:
    """Tokens per tag, all tokens, and the tag's share."""
    from pyspark.sql import Window

    per_tag = tokens.groupBy("tag").agg(F.count("*").alias("tokens"))
    # The total is summed over the per-tag counts (one row per tag of the
    # tagset), so the tokens are read once.
    total = F.sum("tokens").over(Window.partitionBy())
    return per_tag.select(
        "tag", "tokens", total.alias("total"), (F.col("tokens") / total).alias("share"))


def word_tag_profile(tokens: DataFrame) -> DataFrame:
    """Per lower-cased word: its total and a tag -> count map.  The map of
    one word holds at most one entry per tag of the tagset."""
    pairs = tokens.groupBy(F.lower("word").alias("word"), "tag").agg(F.count("*").alias("n"))
    return pairs.groupBy("word").agg(
        F.sum("n").alias("total"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("tag", "n")))).alias("tag_counts"),
    )


def tag_bigrams(sentences: DataFrame) -> DataFrame:
    """Adjacent tag pairs with sentence start and end markers, counted.

    Pairs are formed inside each sentence row with ``zip_with`` over the
    marked tag array, then exploded and counted.
    """
    marked = sentence_tags(sentences).select(
        F.concat(F.array(F.lit(START)), F.col("tags"), F.array(F.lit(END))).alias("seq")
    )
    pairs = marked.select(
        F.explode(
            F.arrays_zip(
                F.slice("seq", 1, F.size("seq") - 1).alias("first"),
                F.slice("seq", 2, F.size("seq") - 1).alias("second"),
            )
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.first").alias("first"), F.col("pair.second").alias("second")).agg(
        F.count("*").alias("count")
    )


def lexical_probabilities(tokens: DataFrame) -> DataFrame:
    """P(tag | word) and P(word | tag) from token counts, case-sensitive.

    Tag totals (one row per tag of the tagset) are broadcast after a size
    check; word totals join on the word.
    """
    pairs = tokens.groupBy("word", "tag").agg(F.count("*").alias("pair_count"))
    words = pairs.groupBy("word").agg(F.sum("pair_count").alias("word_n"))
    tags = checked_broadcast(pairs.groupBy("tag").agg(F.sum("pair_count").alias("tag_n")))
    return pairs.join(words, "word").join(tags, "tag").select(
        "word", "tag", "pair_count",
        (F.col("pair_count") / F.col("word_n")).alias("p_tag_given_word"),
        (F.col("pair_count") / F.col("tag_n")).alias("p_word_given_tag"),
    )


def reduce_tagset(tokens: DataFrame) -> DataFrame:
    """Distinct (word, tag) pairs whose tag has one character, or two not
    starting with ``v`` or ``F``; the empty element ``*0*`` is dropped."""
    n = F.length("tag")
    keep = (n == 1) | ((n == 2) & ~F.substring("tag", 1, 1).isin("v", "F"))
    return tokens.where(keep & (F.col("word") != "*0*")).select("word", "tag").distinct()


def lemmatize_tokens(tokens: DataFrame, lemmas: DataFrame, irregular: DataFrame, rules: DataFrame) -> DataFrame:
    """Each token with the lower-case dictionary form of its word, or null.

    The first candidate found in ``lemmas`` wins: the word itself, the lemma of
    an irregular form (smallest ``line_no``), the word with one ending replaced
    (smallest ``rule_no``).  Case is ignored.
    """
    forms = tokens.select(F.lower("word").alias("form")).where("form is not null").distinct()
    itself = forms.select("form", F.col("form").alias("lemma"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("no"))
    listed = irregular.select(F.lower("form").alias("form"), F.lower("lemma").alias("lemma"),
                              F.lit(1).alias("kind"), F.col("line_no").cast("long").alias("no"))
    endings = forms.select("form", F.explode(F.sequence(F.lit(0), F.length("form"))).alias("stem"))
    endings = endings.withColumn("suffix", F.expr("substring(form, stem + 1)"))
    replaced = endings.join(rules.withColumn("suffix", F.lower("suffix")), "suffix").select(
        "form", F.concat(F.expr("substring(form, 1, stem)"), F.lower("replacement")).alias("lemma"),
        F.lit(2).alias("kind"), F.col("rule_no").cast("long").alias("no"))
    candidates = itself.union(listed.join(forms, "form", "left_semi")).union(replaced)
    known = candidates.join(lemmas.select(F.lower("lemma").alias("lemma")), "lemma", "left_semi")
    best = known.groupBy("form").agg(F.min_by("lemma", F.struct("kind", "no")).alias("lemma"))
    return tokens.withColumn("form", F.lower("word")).join(best, "form", "left").drop("form")
