import os
import random

import numpy as np
from tokenizers import Tokenizer

from brezo.llm import tokens

#: Made-up fragments that meet at every kind of word boundary.
PIECES = ["a", "b", " ", "  ", "\n", "'", "ll", "re", "'ve", "!", "<|endoftext|>", "<", "é", "th", "1",
          "\t", "日", ".", "\x1c", " ", "é", "😀"]


def fuzz(n, longest, seed):
    pick = random.Random(seed)
    return ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, longest))) for _ in range(n)]


def test_ids_equal_the_tokenizer(tokenizer_dir):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizer_dir, name)
        ids, library = tokens.TokenIds(tokens.read_tokenizer(path)), Tokenizer.from_file(path)
        for text in [*fuzz(1500, 20, 1), "word " * 500, "x" * 3000, " " * 100_000 + "x"]:
            expected = library.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids(text), "<u4").tolist() == expected, repr(text)


def test_special_tokens_can_be_plain_text(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    encoder, library = tokens.TokenIds(tokens.read_tokenizer(path), plain=True), Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for text in [*fuzz(1500, 20, 3), "a<|endoftext|>", " <|endoftext|>!"]:
        assert encoder.ids(text) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_settled_characters_are_cut_as_the_tokenizers_cut_them(tokenizer_dir):
    settled = [chr(c) for c in range(0x10000) if not 0xD800 <= c < 0xE000 and tokens._SETTLED_TEXT.fullmatch(chr(c))]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(tokenizer_dir, name)
        ids, library = tokens.TokenIds(tokens.read_tokenizer(path)), Tokenizer.from_file(path)
        texts = [f"a{c}b {c}1{c}2 !{c}?  {c}{c} {c}'s" for c in settled]
        for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
            assert np.frombuffer(ids(text), "<u4").tolist() == expected.ids, repr(text)


def test_every_prefix_count_equals_encoding_the_prefix(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    counts, library = tokens.PrefixCounts(tokens.read_tokenizer(path)), Tokenizer.from_file(path)
    for text in [*fuzz(500, 20, 2), "=" * 150 + " " * 70 + "we'll they're", "naïve façade  déjà vu"]:
        expected = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
        assert np.cumsum(np.frombuffer(counts.steps(text), "<i2")).tolist() == expected, repr(text)


def test_counts_of_rows(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [None, "", "one two three", "one two three", "é " * 4000]
    docs = spark.createDataFrame(
        [(i if i else None, t, "x", b"1") for i, t in enumerate(texts)],
        "key long, body string, text string, n_tokens binary")
    result = tokens.prefix_token_counts(docs, path, "key", "body")
    rows = sorted(result.collect(), key=lambda r: r.doc_id or 0)
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "").ids) for t in texts]
    assert tokens.tokens_in_prefix(rows[2].prefix_steps, 7) == 2
    assert tokens.tokens_in_prefix(rows[2].prefix_steps, 0) == 0
    fits = {r.doc_id: r.fits_chars for r in tokens.longest_prefix(result, 2).collect()}
    assert fits[1] == 0 and fits[2] == len("one two")
    assert tokens.prefix_token_counts(docs.limit(0), path, "key", "body").count() == 0
