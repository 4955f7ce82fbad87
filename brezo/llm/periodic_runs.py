"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with smallest period q (words q apart are equal)
that is at least four periods and six words long.  Periods are searched one
octave at a time, from 2^k to below 2^(k+1).  For each octave a text is cut
into overlapping tiles, each of which is solved by itself: around a boundary,
Z-functions tell for all periods at once how far the words agree to both sides.
What the tiles of one text and period find is then shuffled together and joined up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brezo.llm.batches import broadcast_if_small, limit_batches, map_texts, named

#: Shortest run, in periods and in words.
MIN_PERIODS, MIN_WORDS = 4, 6
#: Words that one tile answers for, unless its octave needs more.
TILE_WORDS = 4096

#: Odd numbers that mix the hashes of two halves of a block.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def z_function(items: list) -> list[int]:
    """For each place, how many items from there on equal those from the start on."""
    size = len(items)
    z, left, right = [size] + [0] * (size - 1), 0, 0
    for i in range(1, size):
        n = min(right - i, z[i - left]) if i < right else 0
        while i + n < size and items[n] == items[i + n]:
            n += 1
        z[i] = n
        if i + n > right:
            left, right = i, i + n
    return z


@lru_cache(maxsize=100_000)
def _divisors(number: int) -> tuple[int, ...]:
    """Those below ``number``."""
    small = [d for d in range(1, int(number**0.5) + 1) if number % d == 0]
    return tuple(sorted({d for s in small for d in (s, number // s)} - {number}))


def _matches(words: list, at: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Agreement around the boundary ``at`` for all periods from ``size`` to below twice that.

    Yields the period and the words (start and end) that equal the word one
    period later, looking ``size`` words back and twice as far ahead.  The
    block of ``size`` words at the boundary must agree.  A period whose words
    repeat within it is left out, since the shorter one has the same stretch.
    """
    ahead = z_function(words[at : at + 4 * size])
    periods = [p for p in range(size, min(2 * size, len(ahead))) if ahead[p] >= size]
    periods = [p for p in periods if not any(ahead[d] >= p - d for d in _divisors(p))]
    if not periods:
        return
    before = words[max(0, at - size) : at][::-1]
    back = z_function([*before, None, *words[max(0, at - size) : at + 2 * size][::-1]])
    end = len(before) + 1 + min(at + 2 * size, len(words)) - 1
    for period in periods:
        reach = back[end - (at + period - 1)] if before else 0
        yield period, at - min(reach, len(before)), at + min(ahead[period], 2 * size)


def solve_tile(words: list, rows: np.ndarray, first: int, size: int) -> Iterator[tuple[int, int, int]]:
    """Period, start and end of the agreements in one tile of an octave.

    ``rows`` has the hashes of all blocks of ``size`` words, one row for each
    boundary of the tile and one more; ``first`` is the tile's first boundary.
    Only where a block comes again one period later can there be a run.
    """
    open_ends: dict[int, tuple[int, int]] = {}
    for row in np.flatnonzero((rows[1:] == rows[:-1, :1]).any(axis=1)).tolist():
        for period, start, end in _matches(words, first + row * size, size):
            before = open_ends.get(period)
            if before and start <= before[1]:
                open_ends[period] = before[0], end
            else:
                if before:
                    yield period, *before
                open_ends[period] = start, end
    for period, span in open_ends.items():
        yield period, *span


def agreements(words: list) -> Iterator[tuple[int, int, int]]:
    """What all tiles of a text find, octave by octave."""
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    size = 1
    while MIN_PERIODS * size <= len(words):
        # Blocks near the end of the text have no words to fill them.
        rows = np.zeros((len(words) // size + 2) * size, np.uint64)
        rows[: len(hashes)] = hashes
        rows = rows.reshape(-1, size)
        tile = max(1, TILE_WORDS // size)
        for first in range(0, len(rows) - 1, tile):
            yield from solve_tile(words, rows[first : first + tile + 1], first * size, size)
        hashes = hashes[:-size] * _MIX[0] + (hashes[size:] ^ (hashes[size:] >> np.uint64(29))) * _MIX[1]
        size *= 2


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Texts under two hashes of id and text; rows that share them are equal and have the same runs."""
    text, doc_id = F.coalesce(docs[text_col], F.lit("")), docs[id_col]
    return named(
        docs, doc_id=id_col, text=text, key=F.xxhash64(doc_id, text),
        check=F.xxhash64(F.lit(1), text, doc_id),
    )


def find_runs(keyed: DataFrame) -> DataFrame:
    """All runs of each text: ``key``, ``check`` and ``runs`` (start, length, period), by start and period."""

    def make():
        def work(batch: pa.RecordBatch) -> dict:
            keys, checks = batch.column("key").to_pylist(), batch.column("check").to_pylist()
            found = [
                (key, check, *match)
                for key, check, text in zip(keys, checks, batch.column("text").cast(pa.binary()).to_pylist())
                for match in agreements(text.split())  # on bytes: at ASCII white space
            ]
            return dict(zip(["key", "check", "period", "start", "end"], zip(*found) if found else [[]] * 5))

        return work

    spans = map_texts(keyed, make, "key long, check long, period int, start int, end int")
    text, ordered = ["key", "check", "period"], ["start", "end"]
    before = Window.partitionBy(*text).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, -1)
    opens = (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int")
    stretch = F.sum("opens").over(Window.partitionBy(*text).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0))
    joined = spans.withColumn("opens", opens).withColumn("stretch", stretch).groupBy(*text, "stretch").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
    long_enough = F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_PERIODS * F.col("period"))
    run = F.struct("start", "period", "length")
    in_order = F.transform(F.array_sort(F.collect_list(run)), lambda r: F.struct(r["start"], r["length"], r["period"]))
    return joined.where(long_enough).groupBy("key", "check").agg(in_order.alias("runs"))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's runs, and its text with one period of each left.

    Returns ``doc_id``, ``runs`` (an array of start, length and period in
    words, from 0) and ``collapsed``, the words that no run repeats joined by
    one space.  Words part at ASCII white space.  A missing text is empty and
    has no runs; repeated rows repeat in the result.
    """
    keyed = _keyed(docs, id_col, text_col)
    runs = find_runs(keyed).checkpoint()
    sized = broadcast_if_small(runs, 40 + 12 * F.size("runs"))
    texts = keyed.join(sized, ["key", "check"], "left").select("doc_id", "text", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, found in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("runs").to_pylist()):
                words = text.split()
                for r in found or ():
                    first, end = r["start"] + r["period"], r["start"] + r["length"]
                    words[first:end] = [None] * (end - first)
                out.append(b" ".join([w for w in words if w is not None] if found else words))
            collapsed = pa.array(out, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), collapsed], ["doc_id", "runs", "collapsed"])

    limit_batches(docs.sparkSession)
    id_type = docs.schema[id_col].dataType.simpleString()
    result = texts.mapInArrow(
        run, f"doc_id {id_type}, runs array<struct<start: int, length: int, period: int>>, collapsed string")
    return result.withColumn("runs", F.coalesce("runs", F.array().cast(result.schema["runs"].dataType)))
