"""Documents that contain benchmark items, found with spaced seeds.

A seed is a hash of some words of a short window; the mask says which ones, and
the others may differ.  Several masks leave different words out, so a copied
passage with single words replaced still shares seeds with its original.  A
shared seed lines document and item up, and the item's words are then compared
one by one along that line.  Words put in or left out move the rest of a copy to
another line, so the lines of one item are added up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brezo.llm.batches import broadcast_if_small
from brezo.session import materialize

#: Which words of a window of eight count.
MASKS = [(0, 1, 2, 4, 6, 7), (0, 2, 3, 5, 6, 7)]
SPAN = 8
#: A passage of so many words of an item is a leak, however long the item is.
MIN_WORDS = 13
#: The share of a shorter item's words that a document must repeat.
MIN_SHARE = 0.5


def _words(text: Column) -> Column:
    """The hash of each word; comparing and combining numbers is quick."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(df: DataFrame, words: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """A row for each window and mask: ``at`` and ``seed`` in place of ``words``."""
    rest = [c for c in df.columns if c != words]
    shifted = [F.slice(words, k + 1, F.greatest(F.size(words) - k, F.lit(0))).alias(f"w{k}") for k in range(SPAN)]
    shortest = min(mask[-1] for mask in masks)
    windows = df.select(*rest, F.posexplode(F.arrays_zip(*shifted)).alias("at", "w")).filter(f"w.w{shortest} is not null")
    seeds = [
        F.when(F.col(f"w.w{mask[-1]}").isNotNull(),
               F.xxhash64(F.lit(sum(1 << o for o in mask)), *[F.col(f"w.w{o}") for o in mask]))
        for mask in masks
    ]
    return windows.select(*rest, "at", F.explode(F.array(*seeds)).alias("seed")).filter("seed is not null")


def _item_seeds(items: DataFrame) -> tuple[DataFrame, list[tuple[int, ...]]]:
    """The seeds of all items, and the masks to look for; an item shorter than a window is one seed."""
    size = F.size("item")
    short = [r.n for r in items.filter((size > 0) & (size < SPAN)).select(size.alias("n")).distinct().collect()]
    seeds, masks = _seeds(items.filter(size >= SPAN), "item", MASKS), list(MASKS)
    for n in short:
        whole = tuple(range(n))
        seeds = seeds.union(_seeds(items.filter(size == n), "item", [whole]))
        masks.append(whole)
    return seeds.withColumnRenamed("at", "item_at").distinct(), masks


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", min_share: float = MIN_SHARE,
) -> DataFrame:
    """``doc_id, item_id, n_matched, share``: each document with each benchmark item it repeats.

    An item is repeated if ``MIN_WORDS`` of its words stand in passages close to
    each other, or ``min_share`` of them anywhere in the document.  ``n_matched``
    and ``share`` tell how many of the item's words the document's passages have;
    case does not matter.  An item of fewer than eight words must be there as a
    whole.  An empty or missing text matches nothing.  Repeated rows give one
    result row.  Empty tables give an empty result.
    """
    return _matches(docs, benchmark, id_col, text_col, item_id_col, item_text_col, min_share).drop("text_key")


def _matches(docs, benchmark, id_col, text_col, item_id_col, item_text_col, min_share) -> DataFrame:
    items = materialize(benchmark.select(
        benchmark[item_id_col].alias("item_id"), _words(benchmark[item_text_col]).alias("item")))
    seeds, masks = _item_seeds(items)

    rows = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[text_col]).alias("text_key"),
                       _words(docs[text_col]).alias("words"))
    hits = _seeds(rows, "words", masks).join(broadcast_if_small(materialize(seeds), F.lit(40)), "seed")
    lines = materialize(hits.select("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())

    # Compare along each line; only documents with a hit are read again.
    hit = lines.withColumnRenamed("doc_id", "hit_id").withColumnRenamed("text_key", "hit_key")
    found = rows.join(
        broadcast_if_small(hit, F.lit(40)),
        F.col("text_key").eqNullSafe(F.col("hit_key")) & F.col("doc_id").eqNullSafe(F.col("hit_id")))
    found = found.join(broadcast_if_small(items, 20 * F.size("item")), "item_id")
    length, start = F.size("item"), F.greatest(-F.col("shift"), F.lit(0))
    part = F.slice("words", F.greatest(F.col("shift"), F.lit(0)) + 1, length)
    own = F.slice("item", start + 1, length)
    equal = F.zip_with(part, own, lambda a, b: F.coalesce(a == b, F.lit(False)))
    found = found.select("doc_id", "text_key", "item_id", "shift", length.alias("length"), start.alias("start"), equal.alias("equal"))
    return _add_up(found, min_share)


def _add_up(lines: DataFrame, min_share: float) -> DataFrame:
    """The item words that the lines of each document and item have together, if enough.

    A line with less than ``min_share`` of the item counts only where half of the
    words around are equal too, since far from a passage words agree by chance.
    """
    n_equal = F.size(F.filter("equal", lambda e: e))
    around = lambda i: F.slice("equal", F.greatest(i - SPAN // 2 + 2, F.lit(1)), SPAN)
    dense = lambda i: 2 * F.size(F.filter(around(i), lambda e: e)) >= SPAN
    whole = n_equal >= min_share * F.col("length")
    places = F.transform("equal", lambda e, i: F.when(e & (F.col("whole") | dense(i)), i + F.col("start")))
    lines = lines.withColumn("whole", whole).withColumn("places", F.array_compact(places))

    # Any two lines that lie at most an item's length apart share a stretch.
    key = ["doc_id", "text_key", "item_id", "length"]
    stretch = F.floor(F.col("shift") / F.col("length"))
    near = lines.select(*key, "places", F.explode(F.array(stretch - 1, stretch)).alias("stretch"))
    together = F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")
    near = near.groupBy(*key, "stretch").agg(together)
    found = near.groupBy(*key).agg(F.max(F.size("places")).alias("n_near"), together)
    found = found.withColumn("n_matched", F.size("places")).withColumn("share", F.col("n_matched") / F.col("length"))
    enough = F.when(F.col("length") < SPAN, F.col("share") == 1).otherwise(
        (F.col("n_near") >= MIN_WORDS) | (F.col("share") >= min_share))
    return found.filter(enough).select("doc_id", "text_key", "item_id", "n_matched", "share")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_share: float = MIN_SHARE
) -> DataFrame:
    """``docs`` without the rows that repeat a benchmark item, all columns unchanged."""
    found = _matches(docs, benchmark, id_col, text_col, "item_id", "text", min_share)
    found = materialize(found.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).distinct())
    same = docs[id_col].eqNullSafe(F.col("__id")) & F.xxhash64(docs[text_col]).eqNullSafe(F.col("__key"))
    return docs.join(broadcast_if_small(found, F.lit(16)), same, "left_anti")
