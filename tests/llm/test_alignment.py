import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from brezo.llm import alignment

#: Made-up fragments that meet at every kind of word boundary; the pieces' own space sign is changed by B.
PIECES = ["a", "b", " ", "  ", "\n", "'", "ll", "re", "!", "<|endoftext|>", "<s>", "é", "th", "1", "\t", "日", ".",
          "　", "é", "😀", "  \n", "ing", "aaaa", "tion", "\x00", "<0x41>"]


@pytest.fixture(scope="module")
def paths(tokenizer_dir):
    return os.path.join(tokenizer_dir, "byte_bpe_50k.json"), os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def by_offsets(text, a_library, b_library):
    """Ids and groups from the libraries' own output for the whole text, cut by character scanning."""
    if not text or "▁" in text:
        return [], [], [], []
    a, b = a_library.encode(" " + text, add_special_tokens=False).ids, b_library.encode(text)
    spell_a = [bytes(alignment._BYTE_OF[c] for c in a_library.id_to_token(i)) for i in a]
    spell_b = [bytes([int(p[3:5], 16)]) if b_library.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in ((i, b_library.id_to_piece(i)) for i in b)]
    assert b"".join(spell_a) == b"".join(spell_b) == b" " + text.encode()
    groups, links, i, j = [], [], 0, 0
    while i < len(a):
        left, right, size_a, size_b = [a[i]], [b[j]], len(spell_a[i]), len(spell_b[j])
        while size_a != size_b:
            if size_a < size_b:
                i += 1
                left.append(a[i])
                size_a += len(spell_a[i])
            else:
                j += 1
                right.append(b[j])
                size_b += len(spell_b[j])
        groups.append(f"{','.join(map(str, left))}|{','.join(map(str, right))}")
        links.append((a[i], b[j]))
        i, j = i + 1, j + 1
    return a, b, groups, links


def test_alignment_equals_scanning_whole_texts(spark, paths):
    a_library = Tokenizer.from_file(paths[0])
    a_library.encode_special_tokens = True
    b_library = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    pick = random.Random(3)
    texts = ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 25))) for _ in range(400)]
    texts += [None, "", "a▁b", "same words", "same words", "é" * 3000 + " end "]
    docs = spark.createDataFrame(
        [(i or None, t, "x", 1) for i, t in enumerate(texts)], "key long, body string, links string, n_a int")
    aligned = alignment.align_texts(docs, *paths, "key", "body").checkpoint()
    rows = {r.doc_id or 0: r for r in alignment.weigh_links(aligned).collect()}

    expected = [by_offsets(t, a_library, b_library) for t in texts]
    counts = Counter(link for *_, links in expected for link in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(expected):
        row = rows[i]
        assert (row.n_a, row.n_b, row.groups) == (len(a), len(b), ";".join(groups)), repr(texts[i])
        assert [(link >> 32, link & 0xFFFFFFFF) for link in row.links] == links
        assert row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_empty_table(spark, paths):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align_texts(docs, *paths).checkpoint()).count() == 0
