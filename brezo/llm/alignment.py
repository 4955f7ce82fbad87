"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes, so wherever tokens of both end, the text
falls into groups that match as a whole.  No token of either reaches from a
solid character across a following space, so a text is aligned word by word and
each Python worker remembers the words it has aligned.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from brezo.llm.batches import limit_batches, map_texts, texts_or_empty
from brezo.llm.byte_pairs import LONG, packed_lists, words
from brezo.llm.tokens import TokenIds, read_tokenizer

#: Aligned words a Python worker remembers, the latest so many.
REMEMBERED = 200_000

_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: The byte-level vocabulary writes a byte as itself if it is printable in Latin-1, else as the next free character from 256 on.
_BYTE_OF = {chr(b): b for b in _PRINTABLE} | {
    chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)
}


class Aligned(NamedTuple):
    """An aligned word: its tokens of both kinds, its groups, and the packed pairs of ids that end together."""

    n_a: int
    n_b: int
    groups: str
    links: bytes


@lru_cache(maxsize=1)
def aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    """This Python worker's aligner, with what earlier tasks have learnt."""
    return Aligner(tokenizer_json, piece_model)


class Aligner:
    """Aligns a byte-level tokenizer (A) with a piece tokenizer that has byte pieces (B)."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        self._a = TokenIds(tokenizer_json, plain=True)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = Tokenizer.from_str(tokenizer_json).get_vocab(with_added_tokens=True)
        self._a_bytes = {i: bytes(_BYTE_OF[c] for c in name) for name, i in names.items() if _BYTE_OF.keys() >= {*name}}
        self._b_bytes = [self._piece_bytes(i) for i in range(self._b.get_piece_size())]
        self._a_sizes = {i: len(token) for i, token in self._a_bytes.items()}
        self._b_sizes = [*map(len, self._b_bytes)]
        if any(" " in p.decode(errors="replace").lstrip(" ") for p in self._b_bytes):
            raise ValueError("pieces that reach across words cannot be aligned word by word")
        self._start = self._b.encode("a")
        self._word = lru_cache(REMEMBERED)(self._align_word)

    def _piece_bytes(self, piece_id: int) -> bytes:
        piece = self._b.id_to_piece(piece_id)
        if self._b.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    def __call__(self, text: str) -> list[Aligned] | None:
        """The words of a space and ``text``; none if a tokenizer changes the text."""
        if not text:
            return None
        aligned = [self._word(w) if len(w) <= LONG else self._align_word(w) for w in words(" " + text)]
        return None if None in aligned else aligned

    def _align_word(self, word: str) -> Aligned | None:
        a = self._a.ids(word)
        # The piece tokenizer sets a space before a text, so the word follows a letter of its own.
        b = self._b.encode("a" + word)[len(self._start) :]
        spelt = word.encode()
        if b"".join([self._b_bytes[i] for i in b]) != spelt or b"".join([self._a_bytes[i] for i in a]) != spelt:
            return None
        # Where tokens end, and how many there are up to that place.
        a_ends = dict(zip(accumulate([self._a_sizes[i] for i in a]), count(1)))
        b_ends = dict(zip(accumulate([self._b_sizes[i] for i in b]), count(1)))
        groups, links, a_start, b_start = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            a_end, b_end = a_ends[end], b_ends[end]
            a_last, b_last = a[a_end - 1], b[b_end - 1]
            if a_end - a_start == b_end - b_start == 1:
                groups.append(f"{a_last}|{b_last}")
            else:
                groups.append(f"{','.join(map(str, a[a_start:a_end]))}|{','.join(map(str, b[b_start:b_end]))}")
            links.append(a_last << 32 | b_last)
            a_start, b_start = a_end, b_end
        return Aligned(len(a), len(b), ";".join(groups), array("q", links).tobytes())


def read_pieces(path: str) -> bytes:
    """The piece model's content, read once by the caller and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def align_texts(
    docs: DataFrame, a_path: str, b_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Each row's token groups and links.

    Returns ``doc_id``, ``n_a``, ``n_b`` (tokens), ``groups``, written
    ``a1,a2|b1;a3|b2,b3``, and ``links``: for each group the ids that end it,
    as A's id times 2^32 and B's.  A text that is missing, empty or changed by
    a tokenizer has no tokens; repeated rows repeat in the result.
    """
    tokenizer, pieces = read_tokenizer(a_path), read_pieces(b_path)

    def make():
        align = aligner(tokenizer, pieces)

        def work(batch: pa.RecordBatch) -> dict:
            texts = [align(t) or () for t in batch.column("text").to_pylist()]
            return {
                "doc_id": batch.column("doc_id"), "n_a": [sum(w.n_a for w in t) for t in texts],
                "n_b": [sum(w.n_b for w in t) for t in texts], "groups": [";".join([w.groups for w in t]) for t in texts],
                "links": packed_lists([b"".join([w.links for w in t]) for t in texts], np.int64),
            }

        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        texts_or_empty(docs, id_col, text_col), make,
        f"doc_id {id_type}, n_a long, n_b long, groups string, links array<long>",
    )


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids ends together in all texts: ``link``, ``n``, ``best``.

    ``best`` marks the pairs with the highest count of their B id, ties
    included.  Of two tokens that end together the shorter is a suffix of the
    longer, so the table has at most one row for each suffix of each token,
    however many texts there are.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    b = F.col("link").bitwiseAND(0xFFFFFFFF)
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(b)))


def weigh_links(aligned: DataFrame) -> DataFrame:
    """Add how usual each text's links are among all texts.

    ``n_best`` counts the links that are the most frequent of their B id and
    ``count_sum`` adds up the counts of all links.  ``aligned`` should be
    stored, since it is read twice.  The counts go to every task;
    ``link_counts`` says why they are few.
    """
    counts = link_counts(aligned).orderBy("link").toArrow()
    known, n, best = (np.asarray(counts.column(c)).astype(np.int64) for c in ("link", "n", "best"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("links")
            at = np.searchsorted(known, np.asarray(lists.flatten()))
            ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
            sums = [np.diff(np.concatenate([[0], np.cumsum(weights[at])])[ends]) for weights in (best, n)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, sums)], [*batch.schema.names, "n_best", "count_sum"])

    limit_batches(aligned.sparkSession)
    return aligned.mapInArrow(run, StructType([*aligned.schema.fields]).add("n_best", "long").add("count_sum", "long"))
