"""Best-fit packing of tokenized documents into training sequences.

Only lengths matter for where a piece goes, and there are at most
``capacity`` different ones.  So the packing is worked out on the count of
pieces of each length, which has the same size for any corpus, and the pieces
then find their places in parallel by their rank among those of their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brezo.llm.batches import map_texts, texts_or_empty
from brezo.llm.tokens import read_tokenizer, token_ids
from brezo.session import materialize

#: Parts into which the pieces of one length are split to be ranked.
RANK_PARTS = 256


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack ``counts[length]`` pieces into sequences of ``capacity`` tokens.

    Returns (lengths in a sequence, how many such sequences).  First the
    dominance rules fix small sets that some best packing is sure to contain,
    longest pieces first:

    * a piece that nothing else fits with is alone;
    * a piece and another that fill a sequence exactly belong together;
    * where not even the two shortest others fit with it, a piece goes with the
      longest other that fits.

    What is left goes, longest first, to the sequence it leaves least room in.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    packed: list[tuple[tuple[int, ...], int]] = []

    def fix(lengths: tuple[int, ...], times: int) -> None:
        packed.append((lengths, times))
        for length in lengths:
            left[length] -= times
            if not left[length]:
                del left[length]

    def times(first: int, second: int) -> int:
        return left[first] // 2 if first == second else min(left[first], left[second])

    fixed = True
    while fixed:
        fixed = False
        for length in sorted(left, reverse=True):
            while left.get(length):
                room = capacity - length
                if times(length, room):
                    fix((length, room), times(length, room))
                    fixed = True
                    continue
                shortest = _two_shortest(left, length)
                if not shortest or shortest[0] > room:
                    fix((length,), left[length] if length > room else 1)
                elif len(shortest) < 2 or sum(shortest) > room:
                    other = max(n for n in left if n <= room and times(length, n))
                    fix((length, other), times(length, other))
                else:
                    break
                fixed = True

    # Best fit on groups of equal sequences: room left -> [(lengths, how many)].
    open_groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            room = min((r for r in open_groups if r >= length), default=None)
            if room is None:
                each = min(capacity // length, todo)
                lengths, n = (length,) * each, todo // each
                todo -= n * each
            else:
                lengths, n = open_groups[room].pop()
                if not open_groups[room]:
                    del open_groups[room]
                each = min(room // length, todo)
                if n * each > todo:
                    open_groups.setdefault(room, []).append((lengths, n - todo // each))
                    n = todo // each
                lengths, room = lengths + (length,) * each, room - each * length
                todo -= n * each
            rest = capacity - sum(lengths)
            if rest:
                open_groups.setdefault(rest, []).append((lengths, n))
            else:
                packed.append((lengths, n))
    return packed + [group for groups in open_groups.values() for group in groups]


def _two_shortest(left: Counter, besides: int) -> list[int]:
    """The two shortest pieces apart from one of length ``besides``."""
    out: list[int] = []
    for length in sorted(left)[:3]:
        out += [length] * min(2, left[length] - (length == besides))
    return out[:2]


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, packed: list[tuple[tuple[int, ...], int]]):
        taken: Counter = Counter()
        self._runs: dict[int, tuple[list[int], list[tuple[int, int]]]] = {}
        sequence = 0
        for lengths, n in packed:
            offset = 0
            for length in lengths:
                ranks, places = self._runs.setdefault(length, ([], []))
                ranks.append(taken[length])
                places.append((sequence, offset))
                taken[length] += n
                offset += length
            sequence += n
        self.sequences = sequence

    def __call__(self, length: int, rank: int) -> tuple[int, int]:
        """Sequence and offset of the piece with this rank (from 0) among those of ``length``."""
        ranks, places = self._runs[length]
        run = bisect_right(ranks, rank) - 1
        return places[run][0] + rank - ranks[run], places[run][1]


def token_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Each document's tokens and ``end_id``, cut only where they exceed ``capacity``.

    The first piece of a cut document takes what is left over, so all others
    fill a sequence.  Returns ``doc_id, piece, start, length, ids_crc32``.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def work(batch: pa.RecordBatch) -> dict:
        encode = token_ids(tokenizer)
        rows, piece, start, length, crc = [], [], [], [], []
        for row, text in enumerate(batch.column("text").to_pylist()):
            ids = encode(text) + end
            n = len(ids) // 4
            at = [0, *range(n % capacity or capacity, n + 1, capacity)]
            for k, (a, b) in enumerate(zip(at, at[1:])):
                rows.append(row)
                piece.append(k)
                start.append(a)
                length.append(b - a)
                crc.append(zlib.crc32(ids[4 * a : 4 * b]))
        return {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())), "piece": piece,
                "start": start, "length": length, "ids_crc32": crc}

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        texts_or_empty(docs, id_col, text_col), lambda: work,
        f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long",
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as possible.

    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  A missing text is empty and takes one token, its
    end.  Repeated rows are packed once each.  An empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col))
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(RANK_PARTS))
    pieces = pieces.withColumn("part", part)

    # A piece's rank: those of its length in earlier parts, and those before it in its own.
    sizes = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(
        Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    )
    sizes = materialize(sizes.withColumn("before", F.coalesce(before, F.lit(0))))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = Places(pack_lengths(counts, capacity))

    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("own", own - 1).join(sizes.drop("n"), ["length", "part"])

    def place(batches):
        schema = pa.schema([("doc_id", id_arrow), ("piece", pa.int32()), *[
            (name, pa.int64()) for name in ("start", "length", "ids_crc32", "sequence_id", "offset")]])
        for batch in batches:
            at = [places(n, r) for n, r in zip(batch["length"].to_pylist(), batch["rank"].to_pylist())]
            columns = [batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([s for s, _ in at], pa.int64()), pa.array([o for _, o in at], pa.int64())],
                schema=schema)

    from pyspark.sql.pandas.types import to_arrow_type

    id_arrow = to_arrow_type(pieces.schema["doc_id"].dataType)
    return ranked.select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("own")).alias("rank")
    ).mapInArrow(
        place,
        f"doc_id {pieces.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
        "ids_crc32 long, sequence_id long, offset long",
    )
