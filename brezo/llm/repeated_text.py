"""Long strings that occur more than once anywhere in the corpus.

Sorting all suffixes of a corpus brings equal strings together, but one task
cannot sort them all.  The work is dealt out by content: every string of
``length`` bytes belongs to the rarest-looking gram inside it (the one with the
least hash), so equal strings meet.  Consecutive strings of one gram travel as a
segment, and segments that are copies of each other travel once.

Within a gram's segments the suffixes are sorted by induction.  The suffixes at
the gram are sorted first.  The order one byte further left follows from it: by
that byte, then by the order to its right, and the common prefix of neighbours
grows by one where the byte is the same.  A string occurs again if a neighbour's
common prefix reaches its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.llm.batches import broadcast_if_small, limit_batches, map_texts
from brezo.llm.shingles import rolling_hashes
from brezo.session import materialize

GRAM = 64
#: Segments sorted at once; a gram's segments are never divided.
SORT_ROWS = 20_000

ROW = ["row_key", "row_check"]


def _least_gram(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a ``length``-byte string, where its least gram lies; and all gram hashes."""
    hashes = rolling_hashes(data, GRAM)
    grams = len(hashes)
    # The order is by hash, then place; running minima from both sides of blocks give each window's.
    width = length - GRAM + 1
    order = np.lexsort((np.arange(grams), hashes))
    rank = np.empty(grams, np.int64)
    rank[order] = np.arange(grams)
    padded = np.full(-(-grams // width) * width, grams, np.int64)
    padded[:grams] = rank
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = len(data) - length + 1
    return order[np.minimum(behind[:starts], ahead[width - 1 : width - 1 + starts])], hashes


def segments(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, bytes]]:
    """Start, number of strings, place of the gram, its hash, and a digest of each segment's bytes."""
    if len(text) < length:
        return
    at, hashes = _least_gram(np.frombuffer(text, np.uint8), length)
    bounds = np.concatenate([[0], np.flatnonzero(np.diff(at)) + 1, [len(at)]]).tolist()
    for start, end in zip(bounds, bounds[1:]):
        gram = int(at[start])
        digest = hashlib.blake2b(text[start : end - 1 + length], digest_size=16).digest()
        yield start, end - start, gram - start, int(hashes[gram] >> np.uint64(1)), digest


def _range_least(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least of ``values[first:last]`` for each pair of bounds."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    level = np.log2(last - first).astype(int)
    out = np.empty(len(first), values.dtype)
    for k in np.unique(level):
        here = level == k
        out[here] = np.minimum(table[k][first[here]], table[k][last[here] - 2**k])
    return out


def repeated_starts(texts: list[bytes], grams: np.ndarray, at: np.ndarray, length: int) -> list[np.ndarray]:
    """For each segment, which of its strings also occur in another segment of the same gram."""
    n = len(texts)
    strings = np.array([len(t) for t in texts]) - length + 1
    repeated = [np.zeros(s, dtype=bool) for s in strings.tolist()]
    # The suffixes at the gram; the length at the end keeps padded ones apart.
    tails = [t[a : a + length] for t, a in zip(texts, at.tolist())]
    sizes = np.array([len(t) for t in tails])
    flat = np.frombuffer(b"".join(t.ljust(length, b"\0") for t in tails), np.uint8).reshape(n, length)
    keyed = np.array([t.ljust(length, b"\0") + (len(t) + 257).to_bytes(2, "big") for t in tails])
    order = np.lexsort((keyed, grams))
    a, b = order[:-1], order[1:]
    differ = flat[a] != flat[b]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    common = np.minimum(common, np.minimum(sizes[a], sizes[b]))
    common[grams[a] != grams[b]] = -length  # never reaches the length again

    for left in range(int(at.max()) + 1):
        if left:
            # One byte further left: by that byte, then by the order so far.
            place = np.flatnonzero(at[order] >= left)
            byte = np.array([texts[i][at[i] - left] for i in order[place].tolist()])
            group = grams[order[place]]
            resort = np.lexsort((np.arange(len(place)), byte, group))
            place, byte, group = place[resort], byte[resort], group[resort]
            same = (byte[1:] == byte[:-1]) & (group[1:] == group[:-1])
            fresh = np.full(max(0, len(place) - 1), -length)
            if same.any():
                fresh[same] = 1 + _range_least(common, place[:-1][same], place[1:][same])
            order, common = order[place], fresh
        reach = np.zeros(len(order), dtype=bool)
        reach[1:] |= common >= length
        reach[:-1] |= common >= length
        for i in order[reach].tolist():
            if at[i] - left < strings[i]:
                repeated[i][at[i] - left] = True
    return repeated


def _runs(flags: np.ndarray) -> list[dict]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8))).tolist()
    return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]


def _sorted_by_induction(length: int):
    """Sort a partition's segments, gram by gram, in portions that fit in memory."""
    schema = pa.schema([("gram", pa.int64()), ("digest", pa.binary()), ("runs", pa.list_(pa.struct([
        ("start", pa.int64()), ("end", pa.int64())])))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []

        def done(rows: list[dict]) -> pa.RecordBatch:
            flags = repeated_starts([r["segment"] for r in rows], np.array([r["gram"] for r in rows]),
                                    np.array([r["at"] for r in rows]), length)
            columns = [[r["gram"] for r in rows], [r["digest"] for r in rows], [_runs(f) for f in flags]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            waiting += batch.to_pylist()
            if len(waiting) > SORT_ROWS:
                last = waiting[-1]["gram"]
                ready = [r for r in waiting if r["gram"] != last]
                if ready:
                    yield done(ready)
                    waiting = waiting[len(ready) :]
        if waiting:
            yield done(waiting)

    return work


def remove_repeated_text(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Take out every byte covered by a ``length``-byte string that also starts elsewhere.

    Elsewhere is any other place of the corpus, the same text included; strings
    are judged on the texts as given.  Returns ``doc_id, n_bytes, removed`` (the
    maximal removed runs of bytes) and ``kept``, the bytes that are left.  A
    missing text is empty; a repeated row is a copy; an empty table gives an
    empty result.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), text.alias("text"),
                       F.xxhash64(docs[id_col], text).alias(ROW[0]), F.hash(text, docs[id_col]).alias(ROW[1]))

    def cut(batch: pa.RecordBatch) -> dict:
        found = [(i, *s) for i, t in enumerate(batch.column("text").cast(pa.binary()).to_pylist()) for s in segments(t, length)]
        index, start, strings, at, gram, digest = zip(*found) if found else [[]] * 6
        take = pa.array(index, pa.int64())
        return {**{c: batch.column(c).take(take) for c in ROW}, "start": start, "strings": strings, "at": at,
                "gram": gram, "digest": digest}

    parts = materialize(map_texts(rows.select(*ROW, "text"), lambda: cut,
                                  "row_key long, row_check int, start long, strings int, at int, gram long, digest binary"))
    kinds = parts.groupBy("gram", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct(*ROW, "start", "strings", "at")).alias("one"))
    grams = kinds.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total")).filter("total > 1")
    kinds = materialize(kinds.join(grams.drop("total"), "gram"))
    whole = kinds.filter("copies > 1").select("gram", "digest", F.array(F.struct(
        F.lit(0).cast("long").alias("start"), F.col("one.strings").cast("long").alias("end"))).alias("runs"))

    # Segments that share a gram but are not copies are read again and sorted.
    mixed = kinds.filter("kinds > 1").select("one.*", "gram", "digest")
    mixed = materialize(mixed.groupBy(*ROW).agg(F.collect_list(F.struct("start", "strings", "at", "gram", "digest")).alias("wanted")))

    def read(batch: pa.RecordBatch) -> dict:
        out = [(w["gram"], w["digest"], w["at"], t[w["start"] : w["start"] + w["strings"] - 1 + length])
               for t, wanted in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("wanted").to_pylist())
               for w in wanted]
        return dict(zip(("gram", "digest", "at", "segment"), zip(*out) if out else [[]] * 4))

    again = rows.join(broadcast_if_small(mixed, 60 * F.size("wanted")), ROW).select("text", "wanted")
    again = map_texts(again, lambda: read, "gram long, digest binary, at int, segment binary")
    limit_batches(docs.sparkSession)
    sorted_runs = again.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _sorted_by_induction(length), "gram long, digest binary, runs array<struct<start:long,end:long>>")
    found = materialize(whole.union(sorted_runs.filter(F.size("runs") > 0)))

    spans = parts.join(found, ["gram", "digest"]).groupBy(*ROW).agg(F.collect_set(F.transform(
        "runs", lambda r: F.struct((r["start"] + F.col("start")).alias("start"),
                                   (r["end"] + F.col("start") + length - 1).alias("end")))).alias("covered"))
    spans = materialize(spans.select(*ROW, F.flatten("covered").alias("covered")))

    def remove(batch: pa.RecordBatch) -> dict:
        removed, kept = [], []
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for text, covered in zip(texts, batch.column("covered").to_pylist()):
            runs, parts, at = [], [], 0
            for start, end in sorted((c["start"], c["end"]) for c in covered or []):
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(end, runs[-1]["end"])
                else:
                    runs.append({"start": start, "end": end})
            for run in runs:
                parts.append(text[at : run["start"]])
                at = run["end"]
            removed.append(runs)
            kept.append(b"".join([*parts, text[at:]]))
        return {"doc_id": batch.column("doc_id"), "n_bytes": [len(t) for t in texts], "removed": removed, "kept": kept}

    marked = rows.join(broadcast_if_small(spans, 16 + 16 * F.size("covered")), ROW, "left")
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(marked.select("doc_id", "text", "covered"), lambda: remove,
                     f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
