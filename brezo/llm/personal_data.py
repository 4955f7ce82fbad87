"""Personal data in texts: known patterns, and words that give them away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Removing them is not enough where other words point to the same person: if a
word occurs near one address in most of the texts that have the word, whoever
reads the word knows the address.  The share of a word's texts in which it
stands near an entity measures, in bits against the entity's overall share, how
much it discloses; words above the threshold are marked wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brezo.llm.batches import broadcast_if_small
from brezo.session import materialize

_SPAN = "start:int,order:int,end:int,kind:string,found:string"
SPAN_TYPE = f"array<struct<{_SPAN}>>"
_FOUND_TYPE = f"array<struct<{_SPAN},near:string>>"

# The patterns match what their plain forms do.  Possessive repeats and the
# look-behinds only keep very long runs from being tried from each character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must contain for a kind to be looked for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
#: Words this near an entity, on either side, can give it away.
WINDOW_CHARS = 80
#: Different texts that must show a word beside an entity.
MIN_TEXTS = 3
#: A word discloses an entity that stands beside it in this share of its texts,
#: if the word makes the entity at least so many bits likelier.
MIN_SHARE = 0.5
MIN_BITS = 3.0
#: A whole word; a window may cut words at its edges.
WORD = r"(?<=\P{L})\p{L}++(?=\P{L})"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i + 1, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 0, digit).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), lambda sum_, i: sum_ + value(i))
    return total % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        parts = F.split(found, r"\.")
        return F.forall(parts, lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) & F.forall(
            parts, lambda p: F.coalesce(p.try_cast("int"), F.lit(0)) <= 255)
    digits = _digits(found)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _places(text: Column, pattern: Column, kind: str, order: int) -> Column:
    """All valid matches with their places and the text beside them, up to the next match.

    Places follow from the lengths of what lies between.  They are summed up in
    blocks of about the square root of the number of matches, since each step
    of a sum copies the list it adds to.
    """

    def add(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["before"])
        end = start + F.length(match["found"])
        left = F.right(F.concat(F.lit(" "), match["before"]), F.lit(WINDOW_CHARS + 1))
        right = F.left(F.concat(match["after"], F.lit(" ")), F.lit(WINDOW_CHARS + 1))
        span = F.struct(
            start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"),
            match["found"].alias("found"), F.concat(left, F.lit("  "), right).alias("near"))
        spans = F.when(_valid(kind, match["found"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def append(done: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: s.withField("start", s["start"] + done["at"]).withField(
            "end", s["end"] + done["at"]))
        return F.struct((done["at"] + block["at"]).alias("at"), F.concat(done["spans"], F.array(moved)).alias("spans"))

    def begin(kind_of_list: str) -> Column:
        return F.struct(F.lit(0).alias("at"), F.array().cast(kind_of_list).alias("spans"))

    def sum_up(matches: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(matches))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(matches), width), lambda first: F.aggregate(
            F.slice(matches, first, width), begin(_FOUND_TYPE), add))
        return F.flatten(F.aggregate(blocks, begin(f"array<{_FOUND_TYPE}>"), append, lambda done: done["spans"]))

    def place(found: Column) -> Column:
        def zipped(pieces: Column) -> Column:
            return F.arrays_zip(
                found.alias("found"), F.slice(pieces, F.lit(1), F.size(found)).alias("before"),
                F.slice(pieces, F.lit(2), F.size(found)).alias("after"))

        matches = _once(F.split(text, pattern, -1), zipped)
        return F.when(F.size(found) > 0, _once(matches, sum_up)).otherwise(F.array().cast(_FOUND_TYPE))

    return _once(F.regexp_extract_all(text, pattern, F.lit(0)), place)


def _entities(text: Column, kind: str, order: int) -> Column:
    places = _places(text, F.lit(PATTERNS[kind]), kind, order)
    return F.when(text.rlike(HINTS[kind]), places).otherwise(F.array().cast(_FOUND_TYPE))


def _without_near(spans: Column) -> Column:
    return F.transform(spans, lambda s: s.dropFields("near"))


def _beside(entity: Column) -> Column:
    """The different words within ``WINDOW_CHARS`` of an entity."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(entity["near"]), F.lit(WORD), F.lit(0)))
    return F.transform(words, lambda w: F.struct(F.xxhash64(entity["found"]).alias("entity"), w.alias("word")))


def _words(texts: DataFrame) -> DataFrame:
    """``text_key, word`` for each different word of each row."""
    words = F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))
    return texts.select("text_key", F.explode(words).alias("word")).filter("word != ''")


def _disclosing(found: DataFrame, texts: DataFrame) -> DataFrame:
    """The words that give an entity away; ``texts`` has each text once."""
    pairs = found.select("text_key", F.explode("beside").alias("b")).select("text_key", "b.entity", "b.word")
    pairs = pairs.groupBy("entity", "word").agg(F.count_distinct("text_key").alias("together"))
    pairs = pairs.filter(F.col("together") >= MIN_TEXTS)
    held = _words(texts).groupBy("word").agg(F.count("*").alias("held")).filter(F.col("held") >= MIN_TEXTS)
    entities = found.select("text_key", F.explode("base").alias("b")).select("text_key", F.xxhash64("b.found").alias("entity"))
    entities = entities.groupBy("entity").agg(F.count_distinct("text_key").alias("known"))
    total = found.select(F.count_distinct("text_key")).first()[0]
    share = F.col("together") / F.greatest("held", "together")
    bits = F.log2(share * total / F.col("known"))
    return pairs.join(held, "word").join(entities, "entity").filter((share >= MIN_SHARE) & (bits >= MIN_BITS)).select(
        "word").distinct()


def _terms(texts: DataFrame, words: DataFrame) -> DataFrame:
    """``text_key, terms``: every place of the given words in texts that have any."""
    held = _words(texts).join(broadcast_if_small(words, F.length("word") + 16), "word")
    held = materialize(held.groupBy("text_key").agg(F.array_sort(F.collect_set("word")).alias("words")))
    held = broadcast_if_small(held, F.length(F.array_join("words", " ")) + 32)
    # Words are letters only, so that they are patterns for themselves.
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("words", "|"), F.lit(r")(?!\p{L})"))
    places = _places(F.col("text"), F.col("pattern"), "term", len(PATTERNS))
    marked = texts.join(held, "text_key").withColumn("pattern", pattern)
    return marked.select("text_key", _without_near(places).alias("terms")).dropDuplicates(["text_key"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in each row of ``docs``.

    Returns ``doc_id, text_key, n_email, n_ip, n_card, n_phone, base, spans``.
    ``base`` holds the pattern matches and ``spans`` also the disclosing words,
    both ordered by place, in characters with the end exclusive.  A missing
    text counts as empty and has none; repeated rows are repeated; an empty
    table gives an empty result.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    texts = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    places = F.array_sort(F.concat(*[_entities(F.col("text"), kind, order) for order, kind in enumerate(PATTERNS)]))

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = texts.select("doc_id", "text_key", places.alias("places"))
    found = found.select("doc_id", "text_key", _without_near(F.col("places")).alias("base"), F.array_distinct(
        F.flatten(F.transform("places", _beside))).alias("beside"))
    found = materialize(found.select("doc_id", "text_key", *map(number, PATTERNS), "base", "beside"))

    once = texts.select("text_key", "text").dropDuplicates(["text_key"])
    terms = _terms(texts, materialize(_disclosing(found, once)))
    spans = F.array_sort(F.concat("base", F.coalesce("terms", F.array().cast(SPAN_TYPE))))
    return found.drop("beside").join(terms, "text_key", "left").withColumn("spans", spans).drop("terms")


def sanitized(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` with each span replaced by its kind in angle brackets.

    Of spans that overlap, the first stands for all.
    """
    marked = personal_data(docs, id_col, text_col).select("text_key", "spans").dropDuplicates(["text_key"])
    rows = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = rows.withColumn("text_key", F.xxhash64("text")).join(marked, "text_key")

    def replace(done: Column, span: Column) -> Column:
        part = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, span["start"] - done["at"]),
                        F.lit("<"), span["kind"], F.lit(">"))
        fits = span["start"] >= done["at"]
        return F.struct(F.when(fits, part).otherwise(done["text"]).alias("text"),
                        F.greatest(done["at"], span["end"]).alias("at"))

    begin = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    text = F.aggregate("spans", begin, replace, lambda done: F.concat(
        done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return rows.select("doc_id", text.alias("text"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
