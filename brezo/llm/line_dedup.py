"""Boilerplate lines: those that a large share of a host's pages have.

Menus, notices and licence lines come back on page after page of a site.  A
line's share is the number of different texts of the host that contain it by
the number of different texts of the host; copies of one text count once, also
slightly changed ones, or the lines of a text that was copied often would go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brezo.llm.batches import broadcast_if_small
from brezo.llm.components import connected_components
from brezo.session import materialize

MAX_SHARE = 0.08
#: A line in fewer different texts is no boilerplate, however small the host.
MIN_TEXTS = 3
#: Texts are sketched by the smallest hashes of their runs of five words.
SKETCH = 64
RUN_WORDS = 5
#: Runs of the sketch's first values bring texts together for comparison.
KEY_VALUES = 4
KEYS = 16
#: The estimated similarity of changed copies; at 80 percent, two in a hundred are missed.
MIN_ALIKE = 0.7


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _sketch(text: Column) -> Column:
    words = F.transform(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))

    def runs(words: Column) -> Column:
        shifted = [F.slice(words, k + 1, F.greatest(F.size(words) - k, F.lit(0))) for k in range(RUN_WORDS)]
        return F.transform(F.arrays_zip(*shifted), lambda run: F.xxhash64(run))

    # As a lambda's argument the words are found once; written out, once for each time they are named.
    distinct = F.array_distinct(F.transform(F.array(words), runs)[0])
    return F.slice(F.sort_array(distinct), 1, SKETCH)


def _changed_copies(texts: DataFrame) -> DataFrame:
    """``copy, root``: the texts that are changed copies of another, ``root`` being the same for all.

    ``texts`` has ``host``, ``copy`` and ``sketch``.  Each text is compared with
    the most typical ones of those it shares a key with, not with all of them.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.least(F.size("sketch") - KEY_VALUES + 1, F.lit(KEYS)), F.lit(1)))
    key = F.transform(starts, lambda at: F.xxhash64("host", F.slice("sketch", at, KEY_VALUES)))
    keys = texts.select("copy", F.explode(key).alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    keys = materialize(keys.join(shared, "key"))
    typical = keys.groupBy("copy").agg(F.sum("n").alias("weight"))
    best = keys.join(typical, "copy").groupBy("key").agg(F.max(F.struct("weight", "copy"))["copy"].alias("other"))
    pairs = keys.join(best, "key").filter("copy <> other").select("copy", "other").distinct()
    both = pairs.join(texts.select("copy", "sketch"), "copy").join(
        texts.select(F.col("copy").alias("other"), F.col("sketch").alias("other_sketch")), "other")
    union = F.slice(F.array_sort(F.array_union("sketch", "other_sketch")), 1, SKETCH)
    common = F.array_intersect(union, F.array_intersect("sketch", "other_sketch"))
    links = both.filter(F.size(common) >= MIN_ALIKE * F.size(union))
    links = materialize(links.select(F.least("copy", "other").alias("a"), F.greatest("copy", "other").alias("b")).distinct())
    return connected_components(links).toDF("copy", "root")


def boilerplate_lines(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE
) -> DataFrame:
    """``host`` and ``lines``, the hashes of the host's boilerplate lines.

    A host has at most (lines of its average text / ``max_share``) of them.
    """
    rows = docs.filter(docs[host_col].isNotNull() & docs[text_col].isNotNull())
    texts = rows.select(
        rows[host_col].alias("host"), F.xxhash64(rows[host_col], rows[text_col]).alias("copy"),
        F.array_distinct(F.transform(F.filter(F.split(rows[text_col], "\n"), lambda s: F.trim(s) != ""), _line_key))
        .alias("lines"), _sketch(rows[text_col]).alias("sketch"))
    texts = materialize(texts.dropDuplicates(["copy"]))
    copies = _changed_copies(texts.select("host", "copy", "sketch"))
    texts = texts.drop("sketch").join(broadcast_if_small(copies, F.lit(16)), "copy", "left")
    texts = texts.select("host", F.coalesce("root", "copy").alias("copy"), "lines")
    total = texts.groupBy("host").agg(F.count_distinct("copy").alias("total"))
    enough = (F.col("n") >= MIN_TEXTS) & (F.col("n") > max_share * F.col("total"))
    # Lines frequent with copies counted are few; only theirs are counted without.
    often = texts.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    often = often.join(total, "host").filter(enough)
    often = materialize(often.groupBy("host", "total").agg(F.collect_list("line").alias("often")))
    found = texts.join(broadcast_if_small(often, F.size("often") * 8), "host")
    found = found.select("host", "total", "copy", F.explode(F.array_intersect("lines", "often")).alias("line"))
    found = found.groupBy("host", "total", "line").agg(F.count_distinct("copy").alias("n"))
    found = found.filter(enough)
    return materialize(found.groupBy("host").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(
    docs: DataFrame, host_col: str = "source", text_col: str = "text", max_share: float = MAX_SHARE
) -> DataFrame:
    """``docs`` without the boilerplate lines of each row's host.

    All rows and columns stay, the text shortened.  Rows without a host or a
    text are unchanged, as is an empty table.  Other lines keep their order
    and white space.
    """
    found = boilerplate_lines(docs, host_col, text_col, max_share)
    found = broadcast_if_small(found, F.size("lines") * 8).toDF("__host", "__lines")
    joined = docs.join(found, docs[host_col] == found["__host"], "left")
    lines = F.split(docs[text_col], "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__lines", _line_key(line)))
    text = F.when(F.col("__lines").isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
