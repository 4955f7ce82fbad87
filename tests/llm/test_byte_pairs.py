import os
import random

import numpy as np
import pytest
import tiktoken

from brezo.llm import byte_pairs

#: Made-up fragments that meet at every kind of word boundary.
PIECES = ["a", "b", " ", "  ", "\n", "'", "ll", "re", "'ve", "!", "<|endoftext|>", "<", "é", "th", "1", "\t", "日",
          ".", "\x1c", "　", "é", "😀", "  \n", "ing", "aaaa", "tion", "\x00"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def encoders(request, tokenizer_dir):
    own = byte_pairs.BytePairs(byte_pairs.read_ranks(os.path.join(tokenizer_dir, request.param)))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=own.ranks, special_tokens={})
    return own, library


def fuzz(pick, longest):
    return "".join(pick.choice(PIECES) for _ in range(pick.randint(0, longest)))


def test_ids_equal_the_library(encoders):
    own, library = encoders
    pick = random.Random(1)
    for text in [*(fuzz(pick, 25) for _ in range(2000)), "x" * 3000, "ab" * 2000 + "!" * 500 + " " * 2000]:
        assert np.frombuffer(own.encode(text), np.int32).tolist() == library.encode_ordinary(text), repr(text)


def test_table_gives_the_ids_of_every_prefix_of_a_word(encoders):
    own, library = encoders
    word = "antidisestablishmentarianismaaaaaaaaaa"
    table = own.last_tokens(word)
    for end in range(1, len(word) + 1):
        assert own.ids(word[:end], table[:end]) == library.encode_ordinary(word[:end])


def test_edits_equal_encoding_the_changed_text(encoders):
    own, library = encoders
    pick = random.Random(2)
    for _ in range(2000):
        text, new = fuzz(pick, 25), fuzz(pick, 4)
        start = pick.randint(0, len(text))
        end = pick.choice([start, pick.randint(start, len(text)), len(text)])
        changed, table = own.replace(text, own.last_tokens(text), start, end, new)
        assert changed == text[:start] + new + text[end:]
        assert table == own.last_tokens(changed), (text, start, end, new)
        assert own.ids(changed, table) == library.encode_ordinary(changed)


def test_rows(spark, tokenizer_dir, encoders):
    _, library = encoders
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding(
        "own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.BytePairs(byte_pairs.read_ranks(path)).ranks,
        special_tokens={})
    texts = [None, "", "one two three", "one two three", "é " * 4000, "tail <|endoftext|>"]
    docs = spark.createDataFrame(
        [(i if i else None, t, 7, "x") for i, t in enumerate(texts)], "key long, body string, ids int, bytes string")
    encoded = byte_pairs.encode_texts(docs, path, id_col="key", text_col="body")
    rows = sorted(byte_pairs.decode_ids(encoded, path).collect(), key=lambda r: r.doc_id or 0)
    assert [r.ids for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.bytes) for r in rows] == [(t or "").encode() for t in texts]
    assert byte_pairs.encode_texts(docs.limit(0), path, id_col="key", text_col="body").count() == 0

    odd = spark.createDataFrame([(1, None), (2, [50256]), (3, [-1, 5]), (4, [])], "doc_id int, ids array<int>")
    assert {r.doc_id: r.bytes for r in byte_pairs.decode_ids(odd, path).collect()} == {1: b"", 2: None, 3: None, 4: b""}

    edits = spark.createDataFrame(
        [(2, None, None, " four"), (3, 4, 7, "2"), (5, 90, 99, None)], "doc_id long, start int, end int, new string")
    tables = byte_pairs.prefix_tables(docs, path, id_col="key", text_col="body")
    changed = {r.doc_id: r for r in byte_pairs.edit_texts(tables, edits, path).collect()}
    assert {k: r.text for k, r in changed.items()} == {
        2: "one two three four", 3: "one 2 three", 5: "tail <|endoftext|>"}
    assert all(r.ids == library.encode_ordinary(r.text) for r in changed.values())
