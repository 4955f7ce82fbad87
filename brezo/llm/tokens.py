"""Exact token ids and token counts of whole texts.

A byte-pair tokenizer first cuts a text into words and never merges across a
cut.  Ids need no memory between texts.  Counts of all prefixes take longer to
find, so each Python worker remembers those of the words it has met.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brezo.llm.batches import map_texts, texts_or_empty
from brezo.llm.byte_pairs import SPLIT

#: Distinct words a Python worker remembers from task to task, about 100 MB; at the limit it starts afresh.
CACHE_WORDS = 400_000
#: Longer words are rare and are not remembered.
CACHE_CHARS = 64

#: White space as the tokenizers see it (Python's class has four more characters).
_SPACE, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_BLANK = re.compile(f"{_SPACE}+")
_WORDS = re.compile(f"{_SPACE}*{_SOLID}+|{_SPACE}+")
#: The byte-level tokenizer's words in text of Latin letters, where its Unicode
#: classes can be written out; other text is cut by the tokenizer itself.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_LATIN_TEXT = re.compile(f"[{_LATIN}\\t\\n\\r -~]*")
_LATIN_WORDS = re.compile(
    f"'(?:[stmd]|re|ve|ll)| ?[{_LATIN}]+| ?[0-9]+| ?[^\\s{_LATIN}0-9]+|\\s+(?!\\S)|\\s+"
)
#: The vocabulary writes a byte as one character: itself if it is printable in
#: Latin-1, else the next free one from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_CHARS = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_CHAR_BYTES = {chr(c): b for b, c in {**{b: b for b in _PRINTABLE}, **_BYTE_CHARS}.items()}
#: Characters that every Unicode version since 5.1 puts in the same class, so
#: that all libraries cut them alike: Latin, Greek, Cyrillic, common
#: punctuation, kana, Chinese and Hangul.
_SETTLED_TEXT = re.compile(
    r"[\t\n\r -~\xa0-ɏ̀-ͯΑ-ΡΣ-ώЀ-҂Ҋ-ԓ‐-‧‰-⁞"
    r"€™、-〟ぁ-ゖァ-ヾ一-龥가-힣！-～]*")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, read once by the caller and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def words(text: str) -> list[str]:
    """``text`` cut where no tokenizer word can reach across.

    Each piece is a run of white space with the solid text after it.  Without
    runs of spaces a plain split at spaces cuts at safe places too, and faster.
    """
    if "  " in text or text.endswith(" "):
        return _WORDS.findall(text)
    first, *rest = text.split(" ")
    return [first, *[" " + word for word in rest]] if first else [" " + word for word in rest]


@lru_cache(maxsize=2)
def token_ids(tokenizer_json: str) -> TokenIds:
    """This Python worker's encoder, with what earlier tasks have learnt."""
    return TokenIds(tokenizer_json)


@lru_cache(maxsize=2)
def prefix_counts(tokenizer_json: str) -> PrefixCounts:
    """This Python worker's counter, with what earlier tasks have learnt."""
    return PrefixCounts(tokenizer_json)


class TokenIds:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    Where a tokenizer file follows one of the two usual plans, its merges run in
    a faster library that needs the words as bytes; special tokens, rare
    characters and other tokenizers are left to the file's own library.  With
    ``plain``, special tokens that a text spells out are ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = plain
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        spec = json.loads(tokenizer_json)
        self._cut = self._word_pattern(spec)
        self._merge = self._merger(spec["model"]) if self._cut is not None else None
        self._apart = [] if plain else self._special

    @staticmethod
    def _word_pattern(spec: dict) -> regex.Pattern | str | None:
        """How texts are cut: "" for the byte-level split, a pattern for words with marked ends."""
        before, suffix = spec["pre_tokenizer"] or {}, spec["model"].get("end_of_word_suffix")
        if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"]:
            return "" if not (suffix or spec["normalizer"]) else None
        steps = before.get("pretokenizers", [])
        if suffix and [s["type"] for s in steps] == ["Split", "ByteLevel"]:
            split, level = steps
            plain = not (level["use_regex"] or level["add_prefix_space"])
            if plain and split["behavior"] == "Removed" and split["invert"] and "Regex" in split["pattern"]:
                return regex.compile(split["pattern"]["Regex"])
        return None

    def _merger(self, model: dict) -> tiktoken.Encoding | None:
        """The vocabulary by rank, a word's marked end being a space; none if ids do not follow the merges."""
        vocabulary, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        first = 512 if suffix else 256
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        in_order = all(vocabulary[a + b] == first + n for n, (a, b) in enumerate(pairs))
        if not in_order or model.get("dropout") or model.get("byte_fallback"):
            return None
        special = set(self._special)
        ranks = {}
        for token, rank in vocabulary.items():
            if token not in special:
                ended = bool(suffix) and token.endswith(suffix)
                body = token[: -len(suffix)] if ended else token
                ranks[bytes(map(_CHAR_BYTES.__getitem__, body)) + b" " * ended] = rank
        return tiktoken.Encoding(
            "merges", pat_str="[^ ]+ " if suffix else SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> bytes:
        return array("I", self.ids(text)).tobytes()

    def ids(self, text: str) -> list[int]:
        if not self._merge or not _SETTLED_TEXT.fullmatch(text) or any(s in text for s in self._apart):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        if self._cut:
            # White space only separates words here, so that plain text needs no more than lower case.
            text = text.lower() if _LATIN_TEXT.fullmatch(text) else self._tokenizer.normalizer.normalize_str(text)
            text = " ".join([*self._cut.findall(text), ""])
        return self._merge.encode_ordinary(text)


class PrefixCounts:
    """The exact token count of every prefix of a text.

    Dynamic programming over a word's prefixes: the tokens of a prefix are the
    tokens of a shorter prefix and one more token, namely the one that stays
    apart from the token before it when the two are encoded together.  A
    text's counts are kept as differences from one prefix to the next.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._longest = max(map(len, self._vocabulary))
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._apart: dict[tuple[str, str], bool] = {}
        self._words: dict[str, list[int]] = {}
        self._prefixes: dict[str, tuple[int, str]] = {"": (0, "")}
        self._known: dict[str, bytes] = {}

    def steps(self, text: str) -> bytes:
        """For each character, by how much it changes the token count (16-bit integers)."""
        if any(s in text for s in self._special):
            return self._steps_with_special(text)
        known, out = self._known, []
        for word in words(text):
            step = known.get(word)
            if step is None:
                counts = self._piece_counts(word)
                step = array("h", map(sub, counts, [0, *counts])).tobytes()
                if len(known) > CACHE_WORDS:
                    known.clear()
                if len(self._prefixes) > CACHE_WORDS:
                    self._prefixes = {"": (0, "")}
                for learnt in (self._apart, self._words):
                    if len(learnt) > CACHE_WORDS:
                        learnt.clear()
                if len(word) <= CACHE_CHARS:
                    known[word] = step
            out.append(step)
        return b"".join(out)

    def _steps_with_special(self, text: str) -> bytes:
        """A text that spells out special tokens: each counts as one once complete."""
        pattern = re.compile("|".join(map(re.escape, self._special)))
        out, start = [], 0
        for match in pattern.finditer(text):
            before = text[start : match.start()]
            out.append(self.steps(before))
            # While the special string is incomplete it reads as ordinary text,
            # which can join up with the word before it.
            tail = words(before)[-1] if before else ""
            counts = [self._count(tail)] + [
                self._count(tail + match[0][:n]) for n in range(1, len(match[0]))
            ]
            counts.append(counts[0] + 1)
            out.append(np.diff(np.array(counts, dtype=np.int16)).tobytes())
            start = match.end()
        out.append(self.steps(text[start:]))
        return b"".join(out)

    def _count(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _cut(self, piece: str) -> list[tuple[str, str]]:
        """The tokenizer's words in ``piece``, as text and as the vocabulary writes them."""
        if _LATIN_TEXT.fullmatch(piece):
            return [
                (w, w.encode().decode("latin-1").translate(_BYTE_CHARS))
                for w in _LATIN_WORDS.findall(piece)
            ]
        cut = self._tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        return [(piece[start:end], word) for word, (start, end) in cut]

    def _piece_counts(self, piece: str) -> list[int]:
        """Counts of a piece's prefixes, one for each character."""
        counts: list[int] = []
        base, blank, blank_base = 0, "", 0
        for text, word in self._cut(piece):
            own = self._counts(word)
            total = own[-1]
            if len(word) != len(text):
                own = [own[end - 1] for end in accumulate(len(c.encode()) for c in text)]
            part = [base + n for n in own]
            if blank and _BLANK.match(text):
                # The last character of a run of white space is cut off once solid
                # text follows; a prefix that ends there still has the whole run.
                first = word[: len(text[0].encode())]
                part[0] = blank_base + self._counts(blank + first)[-1]
            if text in ("'re", "'ve", "'ll"):
                part[1] = base + 2  # half a contraction is a quote and a letter
            if _BLANK.fullmatch(text):
                blank_base = blank_base if blank else base
                blank += word
            else:
                blank = ""
            counts += part
            base += total
        return counts

    def _counts(self, word: str) -> list[int]:
        """Counts of the prefixes of a tokenizer word, whose characters stand for bytes."""
        if word in self._words:
            return self._words[word]
        vocabulary, apart, prefixes = self._vocabulary, self._apart, self._prefixes
        counts, short = [], len(word) <= CACHE_CHARS
        ends = [(0, "")]
        for end in range(1, len(word) + 1):
            state = prefixes.get(word[:end]) if short else None
            if state is None:
                for start in range(max(0, end - self._longest), end):
                    token = word[start:end]
                    if token in vocabulary:
                        count, last = ends[start]
                        stays = apart.get((last, token))
                        if stays is None:
                            stays = apart[last, token] = self._stay_apart(last, token)
                        if stays:
                            state = (count + 1, token)
                            break
                if short:
                    prefixes[word[:end]] = state
            ends.append(state)
            counts.append(state[0])
        if short:
            self._words[word] = counts
        return counts

    def _stay_apart(self, left: str, right: str) -> bool:
        encoded = [t.value for t in self._tokenizer.model.tokenize(left + right)]
        return encoded == ([left, right] if left else [right])


def prefix_token_counts(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token counts of whole texts and of all their prefixes.

    Returns a row for each row of ``docs``: ``doc_id``, ``n_bytes``,
    ``n_tokens`` and ``prefix_steps``, the packed changes of the count from
    character to character.  ``longest_prefix`` and ``tokens_in_prefix`` answer
    from these without encoding again.  A missing text is empty and has 0
    tokens; a repeated row is repeated in the result; an empty table gives an
    empty one.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def make():
        counter, packer = prefix_counts(tokenizer), zstandard.ZstdCompressor(level=1)

        def work(batch: pa.RecordBatch) -> dict:
            texts = batch.column("text")
            steps = [counter.steps(t) for t in texts.to_pylist()]
            return {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.compute.binary_length(texts).cast("int64"),
                "n_tokens": [int(np.frombuffer(s, "<i2").sum(dtype=np.int64)) for s in steps],
                "prefix_steps": [packer.compress(s) for s in steps],
            }

        return work

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        texts_or_empty(docs, id_col, text_col), make,
        f"doc_id {id_type}, n_bytes long, n_tokens long, prefix_steps binary",
    )


def _unpack(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(steps), "<i2"), dtype=np.int64)


def tokens_in_prefix(steps: bytes, n_chars: int) -> int:
    """Tokens of the first ``n_chars`` characters."""
    return int(_unpack(steps)[n_chars - 1]) if n_chars else 0


def longest_prefix(counts: DataFrame, budget: int) -> DataFrame:
    """Add ``fits_chars``: the most leading characters that take at most ``budget`` tokens.

    ``counts`` is a result of ``prefix_token_counts``.  An empty text fits with 0.
    """

    @F.pandas_udf("long")
    def fits(steps):
        def one(packed: bytes) -> int:
            within = np.flatnonzero(_unpack(packed) <= budget)
            return int(within[-1]) + 1 if len(within) else 0

        return steps.map(one)

    return counts.withColumn("fits_chars", fits("prefix_steps"))
