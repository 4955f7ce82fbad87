"""Text jobs over a table of posts ``(Id, Texto)``: pattern extraction,
masking, counting, normalisation and tokenizing.

All but the character n-grams runs as native regular-expression and array
functions on each row (no Python), and counts are hash aggregates over exploded rows.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.functions import patterns as PT
from brezo.session import materialize

MOST_GRAMS_HELD = 500_000


def distinct_posts(posts: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per Id.  Rows sharing an Id are copies, so removing repeated
    rows of the needed columns (a hash aggregate keyed on them) leaves one
    row per Id."""
    return posts.select(*(cols or ["Id", "Sentimiento", "Texto"])).distinct()


def texts(posts: DataFrame) -> DataFrame:
    """(Id, text) for every distinct post with a text."""
    return distinct_posts(posts, ["Id", "Texto"]).where(F.col("Texto").isNotNull()).select(
        "Id", F.col("Texto").alias("text"))


def _all(text: F.Column, pattern: str, group: int = 0) -> F.Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def extract_matches(docs: DataFrame, pattern: str, mode: str = "all") -> DataFrame:
    """Every non-overlapping match of ``pattern`` (which has one capture
    group) with its group and 1-based code-point span.

    Spans come from splitting the text on the same pattern: the pieces
    between matches and the matches themselves add up to each start.
    """
    m = _all(F.col("text"), pattern, 0)
    g = _all(F.col("text"), pattern, 1)
    pieces = F.split(F.col("text"), pattern, -1)
    zipped = F.arrays_zip(m.alias("m"), g.alias("g"), F.slice(pieces, 1, F.size(m)).alias("p"))
    init = F.struct(F.lit(0).alias("pos"), F.array().cast("array<int>").alias("starts"))
    starts = F.aggregate(
        zipped, init,
        lambda acc, x: F.struct(
            (acc["pos"] + F.length(x["p"]) + F.length(x["m"])).alias("pos"),
            F.concat(acc["starts"], F.array(acc["pos"] + F.length(x["p"]) + 1)).alias("starts"),
        ),
    )["starts"]
    rows = docs.select(
        "Id", F.posexplode(F.arrays_zip(zipped.alias("z"), starts.alias("s"))).alias("i", "r")
    ).select(
        "Id", (F.col("i") + 1).cast("int").alias("match_no"),
        F.col("r.z.m").alias("match"), F.col("r.z.g").alias("grp"),
        F.col("r.s").cast("int").alias("start"),
        (F.col("r.s") + F.length("r.z.m") - 1).cast("int").alias("end"),
    )
    if mode == "first":
        rows = rows.where(F.col("match_no") == 1)
    elif mode == "anchored":
        rows = rows.where((F.col("match_no") == 1) & (F.col("start") == 1))
    return rows


def numbered_matches(docs: DataFrame, pattern: str, name: str) -> DataFrame:
    """(Id, match_no, <name>) for every non-overlapping match, in text order."""
    return docs.select("Id", F.posexplode(_all(F.col("text"), pattern)).alias("i", name)).select(
        "Id", (F.col("i") + 1).cast("int").alias("match_no"), name)


def word_inventory(docs: DataFrame) -> DataFrame:
    """Words (runs of word characters joined by single inner hyphens) with
    their occurrences and the number of posts holding them."""
    word = rf"{PT.W}+(?:-{PT.W}+)*"
    return docs.select("Id", F.explode(_all(F.col("text"), word)).alias("word")).groupBy("word").agg(
        F.count("*").alias("occurrences"), F.count_distinct("Id").alias("posts"))


def mask_word(docs: DataFrame, word: str, mask: str = "---") -> DataFrame:
    """Replace whole-word occurrences of ``word`` in any case by ``mask``."""
    pattern = rf"(?iu)(?<!{PT.W}){re.escape(word)}(?!{PT.W})"
    replacement = mask.replace("\\", "\\\\").replace("$", "\\$")
    return docs.select(
        "Id", F.regexp_replace("text", pattern, replacement).alias("text"),
        F.regexp_count(F.col("text"), F.lit(pattern)).cast("int").alias("masks"),
    )


def extract_dates(docs: DataFrame) -> DataFrame:
    """Two-digit day and month with an optional 2-4 digit year, separators
    '/' or '-' (mixed allowed), no calendar check."""
    pattern = r"[0-9]{2}[/-][0-9]{2}(?:[/-][0-9]{2,4})?"
    return numbered_matches(docs, pattern, "date_text")


def find_name_mentions(docs: DataFrame, first: str, last: str) -> DataFrame:
    """A surname with an optional first name, each optionally prefixed by #
    or @ and followed by any word characters, in any case, starting at a
    word start."""
    f, s = re.escape(first), re.escape(last)
    pattern = rf"(?iu)(?<!{PT.W})(?:[#@]?{f}{PT.W}*\s+)?[#@]?{s}{PT.W}*"
    rows = numbered_matches(docs, pattern, "mention")
    return rows.withColumn("mention", F.trim("mention"))


def elongated_words(docs: DataFrame) -> DataFrame:
    """Words (runs of word characters) holding one character three or more
    times in a row, exactly as written, with their occurrences."""
    words = docs.select(F.explode(_all(F.col("text"), rf"{PT.W}+")).alias("word"))
    return words.where(F.col("word").rlike(r"(.)\1\1")).groupBy("word").agg(
        F.count("*").alias("occurrences"))


def squeeze_elongation(docs: DataFrame) -> DataFrame:
    """Cut runs of three or more equal word characters (ignoring case) to
    their first character."""
    return docs.select(
        "Id", F.regexp_replace("text", rf"(?iu)({PT.W})\1{{2,}}", "$1").alias("text"))


def censored_words(docs: DataFrame) -> DataFrame:
    """Maximal runs of word characters and asterisks that start and end
    with a word character and hold an asterisk, with their occurrences."""
    runs = docs.select(F.explode(_all(F.col("text"), r"[\p{L}\p{N}_*]+")).alias("word"))
    censored = F.col("word").rlike(rf"^{PT.W}.*{PT.W}$") & F.col("word").contains("*")
    return runs.where(censored).groupBy("word").agg(F.count("*").alias("occurrences"))


def emoji_counts(docs: DataFrame) -> DataFrame:
    """Every code point from U+10000 up, with its number, occurrences and
    the posts holding it."""
    chars = docs.select("Id", F.explode(_all(F.col("text"), PT.SUPPLEMENTARY)).alias("emoji"))
    return chars.groupBy("emoji").agg(
        F.count("*").alias("occurrences"), F.count_distinct("Id").alias("posts")
    ).select("emoji", F.ascii("emoji").cast("int").alias("code"), "occurrences", "posts")


def tokenize_corpus(docs: DataFrame) -> DataFrame:
    """(Id, pos, token) with the ordered Spanish tokenizer."""
    tokens = F.posexplode(_all(F.col("text"), PT.SPANISH_TOKEN)).alias("pos", "token")
    return docs.select("Id", tokens).select(
        "Id", F.col("pos").cast("int"), "token")


def tokenize_files(files: DataFrame, file: str, text: str) -> DataFrame:
    """(file, pos, token) of whole files with the ordered Spanish tokenizer.

    Line breaks part tokens like any white space; only a written-out date may
    run across one.  A file without tokens gives no rows.
    """
    tokens = F.posexplode(_all(F.col(text), PT.SPANISH_TOKEN)).alias("pos", "token")
    return files.select(file, tokens).select(file, F.col("pos").cast("int"), "token")


def post_tokens(text: F.Column) -> F.Column:
    """Model tokens of a text: lower-cased, runs longer than three cut to
    three, then the ordered token rules."""
    squeezed = F.regexp_replace(F.lower(text), r"(?s)(.)\1{3,}", "$1$1$1")
    return _all(squeezed, PT.POST_TOKEN)


def tokenize_posts(docs: DataFrame) -> DataFrame:
    return docs.select("Id", post_tokens(F.col("text")).alias("tokens"))


def remove_stopwords(tokens: DataFrame, stopwords: list[str]) -> DataFrame:
    """Drop tokens equal to a stop word, keeping order and repeats."""
    stop = F.array(*[F.lit(w) for w in stopwords])
    return tokens.select("Id", F.filter("tokens", lambda t: ~F.array_contains(stop, t)).alias("tokens"))


def emoji_name_pairs(names: DataFrame) -> list[tuple[str, str]]:
    """(emoji, name) pairs, longest emoji first.  The table is bounded by
    the Unicode emoji set, so it is read once as a small summary."""
    pairs = [(r[0], r[1]) for r in names.collect() if r[0]]
    return sorted(pairs, key=lambda p: (-len(p[0]), p[0]))


def name_emoji(text: F.Column, pairs: list[tuple[str, str]]) -> F.Column:
    """(text with each listed emoji replaced by ' :name: ', replacements).

    Longer keys are replaced first so flags win over their parts; each
    step counts the occurrences it replaces."""
    init = F.struct(text.alias("t"), F.lit(0).alias("n"))
    if not pairs:
        return init
    table = F.array(*[F.struct(F.lit(e).alias("e"), F.lit(f" :{n}: ").alias("r")) for e, n in pairs])
    return F.aggregate(
        table, init,
        lambda acc, x: F.struct(
            F.replace(acc["t"], x["e"], x["r"]).alias("t"),
            (acc["n"] + F.coalesce(
                ((F.length(acc["t"]) - F.length(F.replace(acc["t"], x["e"], F.lit(""))))
                 / F.length(x["e"])).cast("int"), F.lit(0))).alias("n"),
        ),
    )


def emoji_to_words(posts: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    named = name_emoji(F.col("Texto"), pairs)
    return distinct_posts(posts, ["Id", "Texto"]).select(
        "Id", named["t"].alias("text"), named["n"].cast("int").alias("replaced"))


def clean_text(text: F.Column, pairs: list[tuple[str, str]], stopwords: list[str]) -> F.Column:
    """Normalise a post for models, in order: lower-case; name emoji;
    delete dates, clock times, links, e-mail addresses, numbers, runs of
    dots between word characters, mentions and hashtags; turn punctuation
    and underscores into spaces; split on white space, drop stop words and
    rejoin with single spaces."""
    t = name_emoji(F.lower(text), pairs)["t"]
    for pattern in (
        PT.DATE, PT.TIME, r"(?:http|www)\S*", PT.EMAIL, PT.NUMBER,
        rf"(?<={PT.W})\.+(?={PT.W})", PT.MENTION, PT.HASHTAG,
    ):
        t = F.regexp_replace(t, pattern, "")
    t = F.regexp_replace(t, r"\.\.\.|[.,‘“\"?¿!¡;:%+_]", " ")
    words = F.filter(F.split(F.trim(F.regexp_replace(t, r"(?U)\s+", " ")), " "), lambda w: w != "")
    stop = F.array(*[F.lit(w) for w in stopwords])
    kept = F.filter(words, lambda w: ~F.array_contains(stop, w))
    return F.when(text.isNotNull(), F.array_join(kept, " "))


def clean_posts(posts: DataFrame, pairs: list[tuple[str, str]], stopwords: list[str]) -> DataFrame:
    return distinct_posts(posts, ["Id", "Texto"]).select(
        "Id", clean_text(F.col("Texto"), pairs, stopwords).alias("text"))


def terms(clean: DataFrame) -> DataFrame:
    """(Id, term) for every space-separated term of the cleaned texts."""
    return clean.where(F.col("text").isNotNull()).select(
        "Id", F.explode(F.split("text", " ")).alias("term")).where(F.col("term") != "")


def bag_of_words(clean: DataFrame, training_ids: DataFrame) -> DataFrame:
    """Term counts per post over the vocabulary of the training posts; terms
    outside that vocabulary are ignored."""
    t = terms(clean)
    vocab = t.join(training_ids, "Id", "left_semi").select("term").distinct()
    return t.join(vocab, "term", "left_semi").groupBy("Id", "term").agg(
        F.count("*").cast("int").alias("count"))


def char_ngrams(texts: list[str], low: int, high: int) -> Counter:
    """How often each character n-gram, n in [low, high], occurs in the texts."""
    return Counter(t[i:i + n] for t in texts for n in range(low, high + 1) for i in range(len(t) - n + 1))


def char_ngram_tfidf(clean: DataFrame, training_ids: DataFrame, low: int = 2, high: int = 4,
                     size: int = 10_000) -> DataFrame:
    """Character n-gram TF-IDF weights per post over the ``size`` most
    frequent grams of the training posts (ties by gram).

    weight = count x (ln((1 + N) / (1 + df)) + 1), with N training posts
    and df the training posts holding the gram, then scaled so each post's
    weights have unit Euclidean norm.  A post's grams are counted and weighed
    where its text is; only texts and the totals of grams are shuffled.
    """
    texts = materialize(
        clean.where(F.col("text").isNotNull() & F.col("Id").isNotNull())
        .groupBy("Id").agg(F.collect_list("text").alias("texts"))
    )

    def totals(batches):
        total, posts = Counter(), Counter()
        for batch in batches:
            for post in batch.column("texts").to_pylist():
                counts = char_ngrams(post, low, high)
                total.update(counts)
                posts.update(counts.keys())
                if len(total) > MOST_GRAMS_HELD:
                    yield _gram_totals(total, posts)
                    total, posts = Counter(), Counter()
        yield _gram_totals(total, posts)

    n_docs = training_ids.count()
    vocab = (
        texts.join(training_ids, "Id", "left_semi").select("texts")
        .mapInArrow(totals, "gram string, total long, df long")
        .groupBy("gram").agg(F.sum("total").alias("total"), F.sum("df").alias("df"))
        .orderBy(F.desc("total"), F.asc("gram")).limit(size).collect()
    )
    idf = {r["gram"]: math.log((1.0 + n_docs) / (1.0 + r["df"])) + 1.0 for r in vocab}

    def weigh(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows, grams, weights = [], [], []
                for row, post in enumerate(part.column("texts").to_pylist()):
                    w = {g: n * idf[g] for g, n in char_ngrams(post, low, high).items() if g in idf}
                    norm = math.sqrt(sum(v * v for v in w.values()))
                    rows += [row] * len(w)
                    grams += w
                    weights += [v / norm for v in w.values()]
                ids = part.column("Id").take(pa.array(rows, pa.int32()))
                yield pa.record_batch([ids, pa.array(grams, pa.string()), pa.array(weights, pa.float64())],
                                      names=["Id", "gram", "weight"])

    return texts.mapInArrow(weigh, f"Id {texts.schema['Id'].dataType.simpleString()}, gram string, weight double")


def _gram_totals(total: Counter, posts: Counter) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64()),
         pa.array([posts[g] for g in total], pa.int64())], names=["gram", "total", "df"])
