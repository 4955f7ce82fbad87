"""Byte-level BPE: whole texts to ids, ids back to bytes, and edits in between.

Of all ways to cut a byte string into tokens, BPE picks the one in which no
two neighbours would have merged.  Every prefix of a string therefore has one
possible last token, and a table of these last tokens holds the ids of every
prefix at once.  Appending text adds to the table; an edit renews it only
around the changed words.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.llm.batches import limit_batches, map_texts, named, texts_or_empty

#: How the published rank files expect a text to be split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words, prefixes and token pairs a Python worker remembers, of each the latest so many.
REMEMBERED = 250_000
#: Longer words are rare and are not remembered.
LONG = 64

#: A space that follows white space belongs to the same run; all others start a word.
_INNER_SPACE = regex.compile(r"\s ")
_WORD = regex.compile(r"(?s:.)(?:[^ ]|(?<=\s) )*+")
_BORDER = regex.compile(r"(?<=\S) ")


def words(text: str) -> list[str]:
    """``text`` cut before each space that follows a solid character.

    No split pattern of the published tokenizers reaches across such a place.
    """
    if _INNER_SPACE.search(text):
        return _WORD.findall(text)
    first, *rest = text.split(" ")
    return [w for w in [first, *[" " + w for w in rest]] if w]


def read_ranks(path: str) -> bytes:
    """The rank file's content, read once by the caller and sent to the tasks."""
    with open(path, "rb") as file:
        return file.read()


def token_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Each token's id."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


@lru_cache(maxsize=2)
def byte_pairs(rank_file: bytes, pattern: str) -> BytePairs:
    """This Python worker's encoder, with what earlier tasks have learnt."""
    return BytePairs(rank_file, pattern)


class BytePairs:
    """Encodes by the last token of every prefix.

    A text's table is kept as ``bytes``: for each byte of the text, the length
    of the last token of the prefix that ends there, within its word.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT):
        self.ranks = token_ranks(rank_file)
        self._split = regex.compile(pattern)
        #: The two tokens that merge into each longer one.
        self._halves: dict[bytes, tuple[bytes, bytes]] = {}
        lengths: dict[bytes, set[int]] = {}
        for token in sorted(self.ranks, key=self.ranks.get):
            halves = self._find_halves(token)
            if halves:
                self._halves[token] = halves
            if halves or len(token) == 1:
                lengths.setdefault(token[-2:], set()).add(len(token))
        #: Lengths of the tokens that end in the given two bytes, longest first.
        self._lengths = {tail: sorted(own | {1}, reverse=True) for tail, own in lengths.items()}
        if max(map(len, self.ranks)) > 255:
            raise ValueError("tokens of over 255 bytes do not fit the table of last tokens")
        remember = lru_cache(REMEMBERED)
        self._apart = remember(self._stay_apart)
        self._last = remember(self._last_of_short)
        self._ids = remember(self._word_ids)

    def _find_halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """How merges of lower rank leave ``token`` just before its own, if they lead there."""
        rank = self.ranks[token]
        for cut in range(1, len(token)):
            left, right = token[:cut], token[cut:]
            if all(len(half) == 1 or half in self._halves for half in (left, right)):
                if self._stay_apart(left, right, rank):
                    return left, right
        return None

    def _stay_apart(self, left: bytes, right: bytes, bound: float = float("inf")) -> bool:
        """Whether no merge of rank below ``bound`` ever joins two neighbouring tokens.

        Goes back in time: whichever token was completed later is replaced by
        its half at the common border, which may merge across only earlier than that.
        """
        ranks, halves = self.ranks, self._halves
        while True:
            if ranks.get(left + right, bound) < bound:
                return False
            left_made = ranks[left] if len(left) > 1 else -1
            right_made = ranks[right] if len(right) > 1 else -1
            if left_made > right_made:
                bound, left = min(bound, left_made), halves[left][1]
            elif right_made >= 0:
                # Of equal merges the one further left comes first.
                bound, right = min(bound, right_made + 1), halves[right][0]
            else:
                return True

    def _last_token(self, piece: bytes, end: int, last: Callable[[int], int]) -> int:
        """The length of the last token of ``piece[:end]``; ``last`` knows it for shorter prefixes."""
        for length in self._lengths.get(piece[max(0, end - 2) : end], (1,)):
            start = end - length
            if start >= 0 and (length == 1 or piece[start:end] in self._halves):
                if not start or self._apart(piece[start - last(start) : start], piece[start:end]):
                    return length
        raise ValueError(f"the rank file has no token for byte {piece[end - 1]}")

    def _last_of_short(self, piece: bytes) -> int:
        """As ``_last_token`` for all of a short piece, by way of the shorter ones it needs."""
        if piece in self._halves:
            return len(piece)
        return self._last_token(piece, len(piece), lambda end: self._last(piece[:end]))

    def _last_tokens(self, piece: bytes, known: bytes = b"") -> bytearray:
        """The length of the last token of each prefix of ``piece``; ``known`` has the first ones."""
        found = bytearray(known)
        for end in range(len(known) + 1, len(piece) + 1):
            found.append(self._last_token(piece, end, lambda end: found[end - 1]))
        return found

    def _piece_ids(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) > LONG:
            return self._walk(piece, self._last_tokens(piece))
        ids = []
        while piece:
            length = self._last(piece)
            ids.append(self.ranks[piece[-length:]])
            piece = piece[:-length]
        return ids[::-1]

    def _walk(self, data: bytes, last: bytes) -> list[int]:
        """The ids of ``data``, found from its last token back to its first."""
        ids, end = [], len(data)
        while end:
            length = last[end - 1]
            ids.append(self.ranks[data[end - length : end]])
            end -= length
        return ids[::-1]

    def _word_ids(self, word: str) -> bytes:
        ids = array("i")
        for piece in self._split.findall(word):
            ids.extend(self._piece_ids(piece.encode()))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as 32-bit integers."""
        return b"".join([self._ids(w) if len(w) <= LONG else self._word_ids(w) for w in words(text)])

    def last_tokens(self, text: str) -> bytes:
        """The table of ``text``."""
        return b"".join(self._word_table(word) for word in words(text))

    def _word_table(self, word: str, old: str = "", old_table: bytes = b"") -> bytes:
        """A word's table, which keeps what it can from the table of the ``old`` form of the word."""
        out, at, old_pieces = [], 0, self._split.findall(old)
        for number, piece in enumerate(self._split.findall(word)):
            data, known = piece.encode(), b""
            if number < len(old_pieces):
                before = old_pieces[number].encode()
                known = old_table[at : at + len(os.path.commonprefix([data, before]))]
                if data != before:
                    old_pieces = []  # from here on the pieces start elsewhere
            last = self._last_tokens(data, known)
            if data in self.ranks:
                last[-1] = len(data)
            out.append(last)
            at += len(data)
        return b"".join(out)

    def ids(self, text: str, table: bytes) -> list[int]:
        """Ids of ``text`` by its table."""
        return self._walk(text.encode(), table)

    def replace(self, text: str, table: bytes, start: int, end: int, new: str) -> tuple[str, bytes]:
        """Put ``new`` in place of the characters from ``start`` to ``end``; return the text and its table.

        Only the words that the change touches are encoded again, and the
        first of them only from the change on.
        """
        first = max((m.start() for m in _BORDER.finditer(text, 0, start)), default=0)
        after = _BORDER.search(text, end + 1)
        last = after.start() if after else len(text)
        old, changed = text[first:last], text[first:start] + new + text[end:last]
        at = len(text[:first].encode())
        old_table = table[at : at + len(old.encode())]
        renewed = [self._word_table(word, "" if n else old, old_table) for n, word in enumerate(words(changed))]
        return text[:first] + changed + text[last:], b"".join([table[:at], *renewed, table[at + len(old_table) :]])


def encode_texts(
    docs: DataFrame, rank_path: str, pattern: str = SPLIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``ids`` (an array) of each row's whole text.

    Special tokens are ordinary text.  A missing text is empty and has no ids;
    repeated rows repeat in the result; an empty table gives an empty one.
    """
    ranks = read_ranks(rank_path)

    def make():
        encoder = byte_pairs(ranks, pattern)

        def work(batch: pa.RecordBatch) -> dict:
            ids = [encoder.encode(t) for t in batch.column("text").to_pylist()]
            return {"doc_id": batch.column("doc_id"), "ids": packed_lists(ids, np.int32)}

        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(texts_or_empty(docs, id_col, text_col), make, f"doc_id {id_type}, ids array<int>")


def packed_lists(rows: list[bytes], kind: type) -> pa.ListArray:
    """Packed numbers as one list for each row."""
    ends = np.cumsum([0, *map(len, rows)]) // np.dtype(kind).itemsize
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(rows), kind)))


def decode_ids(encoded: DataFrame, rank_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """``doc_id``, ``ids`` and ``bytes``, the bytes that the ids stand for.

    Missing ids decode to no bytes.  A row with an id that the rank file lacks
    has missing ``bytes``.
    """
    ranks = read_ranks(rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = token_ranks(ranks)
        tokens = [None] * (max(known.values()) + 2)
        for token, rank in known.items():
            tokens[rank] = token
        tokens = pa.array(tokens, pa.binary())
        for batch in batches:
            lists = batch.column("ids")
            ids = np.asarray(lists.flatten().fill_null(-1))
            found = tokens.take(pa.array(np.where((ids < 0) | (ids >= len(tokens)), len(tokens) - 1, ids)))
            data, ends = found.buffers()[2], np.frombuffer(found.buffers()[1], np.int32)[: len(ids) + 1]
            missing, at, out = np.flatnonzero(np.asarray(found.is_null())), 0, []
            for length in lists.value_lengths().fill_null(0).to_pylist():
                lost = np.searchsorted(missing, at) < np.searchsorted(missing, at + length)
                out.append(None if lost else data[ends[at] : ends[at + length]].to_pybytes() if length else b"")
                at += length
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, "bytes"])

    limit_batches(encoded.sparkSession)
    id_type = encoded.schema[id_col].dataType.simpleString()
    return named(encoded, doc_id=id_col, ids=encoded[ids_col].cast("array<int>")).mapInArrow(
        run, f"doc_id {id_type}, ids array<int>, bytes binary"
    )


def prefix_tables(
    docs: DataFrame, rank_path: str, pattern: str = SPLIT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``text`` and ``last_tokens``, the stored form from which ``edit_texts`` goes on."""
    ranks = read_ranks(rank_path)

    def make():
        encoder = byte_pairs(ranks, pattern)

        def work(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text")
            tables = [encoder.last_tokens(t) for t in texts.to_pylist()]
            return {"doc_id": batch.column("doc_id"), "text": texts, "last_tokens": tables}

        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        texts_or_empty(docs, id_col, text_col), make, f"doc_id {id_type}, text string, last_tokens binary"
    )


def edit_texts(tables: DataFrame, edits: DataFrame, rank_path: str, pattern: str = SPLIT) -> DataFrame:
    """The changed texts of ``tables`` with their new ``last_tokens`` and ``ids``.

    ``edits`` has one row for each changed document: ``doc_id``, ``start``,
    ``end`` (characters; a missing start is the end of the text, a missing end
    the start) and ``new``.  Documents without an edit are not returned.
    """
    ranks = read_ranks(rank_path)
    size = F.char_length("text")
    start = F.least(F.coalesce("start", size), size).cast("int")
    jobs = tables.select("doc_id", "text", "last_tokens").join(edits.select("doc_id", "start", "end", "new"), "doc_id")
    jobs = jobs.select(
        "doc_id", "text", "last_tokens", start.alias("start"),
        F.greatest(start, F.least("end", size)).cast("int").alias("end"), F.coalesce("new", F.lit("")).alias("new"),
    )

    def make():
        encoder = byte_pairs(ranks, pattern)

        def work(batch: pa.RecordBatch) -> dict:
            rows = zip(*[batch.column(c).to_pylist() for c in ("text", "last_tokens", "start", "end", "new")])
            done = [encoder.replace(*row) for row in rows]
            return {
                "doc_id": batch.column("doc_id"), "text": [t for t, _ in done], "last_tokens": [t for _, t in done],
                "ids": [encoder.ids(*d) for d in done],
            }

        return work

    id_type = tables.schema["doc_id"].dataType.simpleString()
    return map_texts(jobs, make, f"doc_id {id_type}, text string, last_tokens binary, ids array<int>")
