"""Near-duplicate documents by bottom-k sketches and exact confirmation.

A document is the set of its five-word shingles, hashed by one function, and
its sketch is the ``SKETCH`` smallest hashes.  Two sets that are 80 percent
alike share over half of their sketches but for a chance below 1 in 10,000
(at 85 percent, 1 in a million).

1. Documents with equal sets are one node from here on.
2. Inverted lists, from each sketch value to the nodes that have it, give the
   overlaps.  Of its values a node needs only its rarest ones: whoever shares
   half of the sketch shares at least one of them.  So a passage that very many
   documents share brings no two of them together.
3. The sketch of a pair's union estimates its similarity, which drops most
   false pairs; the full sets decide the rest.
4. Texts that this leaves unsettled, such as many copies of one text with a few
   changes each, get inverted lists over their whole sets.
5. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brezo.llm.batches import map_texts, named
from brezo.llm.components import connected_components
from brezo.llm.shingles import shingle_sets, words_of
from brezo.session import materialize

SKETCH = 32
MORE_HUBS = 4
#: How far an estimate may lie below the similarity asked for before a pair is dropped.
MARGIN = 0.35

ROW = ["row_key", "row_check"]


def _row_keys(doc_id: Column, text: Column) -> list[Column]:
    """Two hashes that tell rows apart by id and text."""
    return [F.xxhash64(doc_id, text).alias(ROW[0]), F.hash(text, doc_id).alias(ROW[1])]


def _sketches(docs: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(words_of(batch.column("text"), fold_case=True))
        return {
            **{name: batch.column(name) for name in ("doc_id", *ROW)},
            "n_shingles": [len(s) for s in sets],
            "fingerprint": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "sketch": [s[:SKETCH].astype(np.int64) for s in sets],
        }

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs, lambda: work,
        f"doc_id {id_type}, row_key long, row_check int, n_shingles long, fingerprint binary, sketch array<long>",
    )


def _lists(sets: DataFrame) -> DataFrame:
    """Inverted lists over each node's rarest values: ``value, node, weight``.

    ``sets`` has ``node``, ``values`` and ``needed``, how many values it must
    share with another to be linked.  ``weight`` is higher the more widely a
    node's values are shared, as they are for the text that others were copied
    from.
    """
    postings = sets.select("node", "needed", F.explode("values").alias("value"))
    often = postings.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1")
    shared = postings.join(often, "value").groupBy("node").agg(
        F.first("needed").alias("needed"), F.sum("n").alias("weight"),
        F.sort_array(F.collect_list(F.struct("n", "value"))).alias("values"),
    )
    shared = shared.filter(F.size("values") >= F.col("needed"))
    rarest = F.slice("values", 1, F.size("values") - F.col("needed") + 1)
    return shared.select("node", "weight", F.explode(rarest).alias("v")).select("v.value", "node", "weight")


def _exact_lists(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The inverted lists of whole sets for the nodes of ``lists``.

    Sets of sizes m and n that are ``percent`` percent alike share at least
    ``(m + n) * percent / (100 + percent)`` shingles.  A node is held to the
    smallest set in its lists that is large enough to be linked with it.  So texts with many changes of their own,
    which a few sketch values cannot tell from each other, meet no more.
    """
    sized = lists.select("value", "node").join(sets.select("node", F.size("shingles").alias("size")), "node")
    met = sized.join(sized.groupBy("value").agg(F.collect_set("size").alias("sizes")), "value")
    similar = F.filter("sizes", lambda other: 100 * other >= percent * F.col("size"))
    smallest = met.groupBy("node").agg(F.min(F.array_min(similar)).alias("smallest"))
    needed = F.ceil((F.size("shingles") + F.col("smallest")) * percent / (100 + percent)).cast("int")
    return _lists(sets.join(smallest, "node").select("node", F.col("shingles").alias("values"), needed.alias("needed")))


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b, similarity, linked`` for each pair; a pair dropped by its estimate has an upper bound."""
    sketch = sets.select("node", F.slice("shingles", 1, SKETCH).alias("sketch"))
    both = pairs.join(sketch.toDF("b", "sb"), "b").join(sketch.toDF("a", "sa"), "a")
    union = F.slice(F.array_sort(F.array_union("sa", "sb")), 1, SKETCH)
    common = F.array_intersect(F.array_intersect(union, F.col("sa")), F.col("sb"))
    estimated = materialize(both.select("a", "b", (F.size(common) / F.size(union)).alias("estimate")))
    near = F.col("estimate") >= percent / 100 - MARGIN
    full = sets.select("node", "shingles")
    exact = estimated.filter(near).join(full.toDF("b", "fb"), "b").join(full.toDF("a", "fa"), "a")
    exact = exact.select("a", "b", F.size(F.array_intersect("fa", "fb")).alias("common"),
                         (F.size("fa") + F.size("fb")).alias("total"))
    exact = exact.select(
        "a", "b", (F.col("common") / (F.col("total") - F.col("common"))).alias("similarity"),
        (100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).alias("linked"))
    dropped = estimated.filter(~near).select("a", "b", (F.col("estimate") + MARGIN).alias("similarity"), F.lit(False))
    return materialize(exact.union(dropped))


def _open(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """``lists`` with each node's root, without those whose nodes are all connected."""
    rooted = lists.join(roots, "node", "left")
    rooted = rooted.select("value", "node", "weight", F.coalesce("root", "node").alias("root"))
    several = rooted.groupBy("value").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    return rooted.join(several.select("value"), "value")


def _unsettled(lists: DataFrame, hubs: DataFrame, compared: DataFrame, percent: int) -> DataFrame:
    """What may add links to ``lists`` once they are compared with their ``hubs``.

    Distance (1 - similarity) obeys the triangle inequality.  So a node linked
    with a hub can only add something through a node that is not, and only if
    their distances from the hub differ by little enough.
    """
    known = compared.select("a", "b", "linked", (1 - F.col("similarity")).alias("distance"))
    known = known.toDF("hub", "node", "linked", "distance").union(known.select("b", "a", "linked", "distance"))
    rest = lists.join(hubs.withColumnRenamed("hub", "node"), ["value", "node"], "left_anti")
    rest = rest.join(hubs, "value").join(known, ["hub", "node"], "left")
    nearest = rest.filter("not linked").groupBy("value", "hub").agg(F.min("distance").alias("nearest"))
    rest = rest.join(nearest, ["value", "hub"], "left")
    near = F.col("distance") >= F.col("nearest") - (1 - percent / 100)
    settled = F.coalesce(F.col("linked"), F.lit(False)) & ~F.coalesce(near, F.lit(False))
    rest = rest.groupBy("value", "node", "weight").agg(F.bool_or(settled).alias("settled"))
    return rest.filter("not settled").drop("settled")


def _hubs(lists: DataFrame, number: int) -> DataFrame:
    """``value, hub, hub_root``: the nodes that each list is compared with next.

    They are the nodes with the most widely shared values, ``number`` of the
    list's largest connected part, which draw in what it still lacks, and as
    many of the others.
    """
    parts = lists.groupBy("value", "root").agg(F.count("*").alias("n")).filter("n > 1")
    main = parts.groupBy("value").agg(F.max_by("root", F.struct("n", "root")).alias("main"))
    sides = lists.join(main, "value", "left").withColumn("side", F.col("root").eqNullSafe(F.col("main")))
    order = Window.partitionBy("value", "side").orderBy(F.desc("weight"), "node")
    top = sides.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= number)
    return materialize(top.select("value", F.col("node").alias("hub"), F.col("root").alias("hub_root")))


def _connected(lists: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, root`` of all nodes that links connect, but for the roots.

    Each round compares the nodes of a list with its hubs, unless they are
    connected already, and drops from it what needs no more comparing.  One hub
    settles a list of copies of one text.  What is left then is listed anew by
    whole sets, with ``MORE_HUBS`` times as many hubs in each further round.
    """
    lists, roots, number = lists.withColumn("root", F.col("node")), None, 1
    while True:
        hubs = _hubs(lists, number)
        spokes = lists.join(hubs, "value").filter("root <> hub_root")
        pairs = spokes.select(F.greatest("node", "hub").alias("b"), F.least("node", "hub").alias("a")).distinct()
        compared = _compare(pairs, sets, percent)
        links = compared.filter("linked").select("a", "b")
        roots = connected_components(roots.toDF("a", "b").union(links) if roots else links)
        rest = _unsettled(lists, hubs.select("value", "hub"), compared, percent)
        lists = materialize(_open(rest, roots))
        if not lists.isEmpty():
            lists = materialize(_open(_exact_lists(lists, sets, percent), roots))
        if lists.isEmpty():
            return roots
        number *= MORE_HUBS


def _groups(docs: DataFrame, id_col: str, text_col: str, percent: int) -> DataFrame:
    rows = named(docs, doc_id=id_col, text=text_col)
    rows = rows.select("doc_id", "text", *_row_keys(rows["doc_id"], rows["text"]))
    sketches = materialize(_sketches(rows))
    nodes = sketches.filter("fingerprint is not null").groupBy("fingerprint").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW)).alias("least"),
        F.first("sketch").alias("sketch"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    half = F.ceil(F.size("sketch") / 2).cast("int")
    lists = materialize(_lists(nodes.select("node", F.col("sketch").alias("values"), half.alias("needed"))))

    listed = nodes.join(lists.select("node").distinct(), "node").select("node", *[f"least.{name}" for name in ROW])
    wanted = rows.join(listed.select(*ROW), ROW, "left_semi")
    sets = map_texts(
        wanted.select(*ROW, "text"),
        lambda: lambda batch: {
            **{name: batch.column(name) for name in ROW},
            "shingles": [s.astype(np.int64) for s in shingle_sets(words_of(batch.column("text"), fold_case=True))],
        },
        "row_key long, row_check int, shingles array<long>",
    )
    sets = materialize(sets.join(listed, ROW).dropDuplicates(["node"]).select("node", "shingles"))

    roots = _connected(lists, sets, percent)
    member = nodes.select("fingerprint", "node", "least").join(roots, "node", "left")
    member = member.withColumn("root", F.coalesce("root", "node"))
    least = member.groupBy("root").agg(F.min("least").alias("stays"))
    member = member.join(least, "root").select("fingerprint", "stays")
    grouped = sketches.drop("sketch").join(member, "fingerprint", "left")
    alone = F.col("fingerprint").isNull()
    component = F.when(alone, F.col("doc_id")).otherwise(F.col("stays.doc_id"))
    kept = alone | (F.struct(*ROW) == F.struct(*[F.col(f"stays.{name}").alias(name) for name in ROW]))
    return grouped.select("doc_id", *ROW, "n_shingles", component.alias("component_id"), kept.alias("kept"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85
) -> DataFrame:
    """The near-duplicate group of each row of ``docs``.

    Rows are linked if the shared part of their shingle sets is at least
    ``percent`` percent of the union (80 or more).  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id the row is connected
    with) and ``kept`` (whether it is the row that stays: the one with that id; of
    several with that id or without any, one text).  A text without words, or a
    missing one, is linked with nothing.  Rows of equal text are one group,
    repeated ids included.  A missing id is never the smallest unless its group
    has no other.  An empty table gives an empty result.
    """
    return _groups(docs, id_col, text_col, percent).drop(*ROW)


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """``docs`` with one row left of each near-duplicate group, all columns unchanged."""
    dropped = _groups(docs, id_col, text_col, percent).filter(~F.col("kept")).select(*ROW)
    keyed = docs.select("*", *_row_keys(docs[id_col], docs[text_col]))
    return keyed.join(dropped, ROW, "left_anti").dropDuplicates(ROW).select(docs.columns)
