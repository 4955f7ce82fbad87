import os
import random
import zlib
from collections import Counter, defaultdict
from math import ceil

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brezo.llm import packing


def fewest(lengths, capacity):
    """The least number of sequences, by trying every partition."""
    best = [len(lengths)]

    def put(i, rooms):
        if len(rooms) >= best[0]:
            return
        if i == len(lengths):
            best[0] = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            put(i + 1, [*rest, room - lengths[i]])
        put(i + 1, [*rooms, capacity - lengths[i]])

    put(0, [])
    return best[0]


def first_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= length), None)
        if at is None:
            rooms.append(capacity - length)
        else:
            rooms[at] -= length
    return len(rooms)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_close_to_the_fewest_sequences(lengths):
    packed = packing.pack_lengths(Counter(lengths), 12)
    assert sum((Counter({k: v * n for k, v in Counter(s).items()}) for s, n in packed), Counter()) == Counter(lengths)
    assert all(sum(s) <= 12 and n > 0 for s, n in packed)
    assert sum(n for _, n in packed) <= fewest(sorted(lengths, reverse=True), 12) + 1


def test_dominance_fixes_what_must_belong_together():
    assert Counter(dict(packing.pack_lengths({7: 3, 3: 2, 6: 1}, 10))) == Counter({(7, 3): 2, (7,): 1, (6,): 1})


def test_large_counts_fill_the_sequences():
    counts = Counter({n: 10**9 // n for n in range(1, 1025)})
    packed = packing.pack_lengths(counts, 1024)
    total = sum(n * k for n, k in counts.items())
    assert sum(n for _, n in packed) <= ceil(total / 1024 * 1.0001)
    assert len(packed) < 50_000


def test_documents(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(4)
    texts = [None, "", "same text", "same text", "word " * 3000,
             *[" ".join(pick.choices(["alpha", "beta", "gamma"], k=pick.randint(1, 60))) for _ in range(200)]]
    docs = spark.createDataFrame(
        [(i or None, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    docs = docs.union(docs.filter("doc_id = 3"))
    rows = packing.pack_documents(docs, path, capacity=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    assert len(by_doc) == len(texts) and len(by_doc[3]) == 2
    for doc, parts in by_doc.items():
        ids = np.array([*library.encode(texts[doc or 0] or "").ids, 2], dtype="<u4")
        parts = sorted(parts, key=lambda r: r.piece)[: 1 if doc == 3 else None]
        assert sum(r.length for r in parts) == len(ids)
        assert all(r.length == 64 for r in parts[1:])
        for r in parts:
            assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
    for parts in by_sequence.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    assert len(by_sequence) <= first_fit_decreasing([r.length for r in rows], 64)
    assert packing.pack_documents(docs.limit(0), path).count() == 0
