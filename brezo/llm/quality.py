"""Quality rules: how well a text compresses, against limits for its length.

Natural prose compresses within a narrow band.  Text that repeats itself
shrinks far more, and encoded or random text hardly at all.  The band depends
on the length, since a compressor finds more to reuse in a longer text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from brezo.llm.batches import map_texts, texts_or_empty
from brezo.llm.shingles import SHINGLE_WORDS, mix, windows, words_of

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

#: Bytes in a chunk; the last one ends where the text does and may overlap the one before.
CHUNK_BYTES = 8192
#: (shorter than so many bytes, least ratio, greatest ratio) of plain to compressed size.
BANDS = [
    (256, 0.0, 2.5),
    (1024, 1.1, 2.8),
    (4096, 1.3, 3.4),
    (16384, 1.5, 4.0),
    (float("inf"), 1.6, 5.0),
]
#: The share of chunks that may shrink more than their band allows, as tables in good texts do.
#: None may shrink less: no chunk of prose comes near the ratio of encoded text.
MAX_REPETITIVE_CHUNKS = 0.125

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _side(size: int, packed: int) -> int:
    """0 within the band for ``size``, -1 below it (noise), 1 above it (repetition)."""
    least, most = next((low, high) for limit, low, high in BANDS if size < limit)
    ratio = size / packed
    return (ratio > most) - (ratio < least)


def _chunks(text: bytes) -> list[bytes]:
    """The chunks of a text that fills at least one."""
    last = len(text) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last >= 0 else []
    return [text[at : at + CHUNK_BYTES] for at in starts]


def _repeated_words(words) -> np.ndarray:
    """How many words of each text lie in a window that the text has more than once."""
    hashes, at = windows(words)
    text = np.searchsorted(words.first, at, side="right") - 1
    keys = mix(hashes + text.astype(np.uint64))
    ordered = np.sort(keys)
    repeats = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    twice = np.zeros(len(at), dtype=bool)
    if len(repeats):
        twice = repeats[np.searchsorted(repeats, keys).clip(max=len(repeats) - 1)] == keys
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, at[twice], 1)
    np.add.at(change, at[twice] + SHINGLE_WORDS, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    return covered[words.first[1:]] - covered[words.first[:-1]]


def _measure(texts: pa.Array) -> dict:
    words = words_of(texts, fold_case=False)
    plain = texts.cast(pa.binary()).to_pylist()
    n_words, repeated = words.count(), _repeated_words(words)
    dup_lines = []
    for text in plain:
        lines = [line for line in text.split(b"\n") if line.strip()]
        dup_lines.append(len(lines) - len(set(lines)))
    base_failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n_words)

    packer = zstandard.ZstdCompressor(level=3)
    ratios, bad_chunks, kept = [], [], []
    for text, failed in zip(plain, base_failed.tolist()):
        packed = len(packer.compress(text))
        sides = [_side(CHUNK_BYTES, len(packer.compress(chunk))) for chunk in _chunks(text)]
        ratios.append(len(text) / packed)
        bad_chunks.append(len(sides) - sides.count(0))
        good = -1 not in sides and sides.count(1) <= MAX_REPETITIVE_CHUNKS * len(sides)
        kept.append(not failed and _side(len(text), packed) == 0 and good)
    return {
        "n_words": n_words,
        "word_chars": words.sums(words.solid & ((words.data & 0xC0) != 0x80)),
        "n_symbols": words.sums(_SYMBOL[words.data]),
        "n_dup_lines": dup_lines,
        "n_repeat_words": repeated,
        "base_failed": base_failed,
        "kept": kept,
        "compression_ratio": ratios,
        "bad_chunks": bad_chunks,
    }


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict for each row of ``docs``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words and texts with
    over ``MAX_REPEAT_PERCENT`` percent of their words in repeated five-word
    windows.  ``kept`` is the verdict: not failed, the whole text's compression
    ratio within the band for its length, none of its chunks below theirs and at
    most ``MAX_REPETITIVE_CHUNKS`` of them above.  A missing text counts as empty and fails;
    repeated rows are judged alike; an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        texts_or_empty(docs, id_col, text_col),
        lambda: lambda batch: {"doc_id": batch.column("doc_id"), **_measure(batch.column("text"))},
        f"doc_id {id_type}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, compression_ratio double, bad_chunks int",
    )


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the verdict of ``quality_report``, all columns unchanged."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(text_col).fill_null("")
        return batch.filter(pa.array(_measure(texts)["kept"], type=pa.bool_()))

    return map_texts(docs, lambda: work, docs.schema, text_col)
