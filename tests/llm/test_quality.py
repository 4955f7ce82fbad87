import base64
import random
import re
from collections import Counter

from brezo.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
            len(lines) - len(set(lines)), len(repeated))


def prose(n, seed):
    pick = random.Random(seed)
    letters = "etaoinshrdlucmfwypvbgk"
    vocabulary = ["".join(pick.choices(letters, range(22, 0, -1), k=pick.randint(1, 9))) for _ in range(3000)]
    return " ".join(pick.choices(vocabulary, [1 / (i + 1) for i in range(3000)], k=n))


def test_measures_and_verdicts(spark):
    pick = random.Random(3)
    clean = [prose(n, n) for n in (12, 60, 400, 5000)]
    noise = "".join(chr(pick.randint(0x4E00, 0x9FFF)) + (" " if i % 9 == 0 else "") for i in range(4000))
    copies = "\n".join(f"row {i} " + "same filler text in each row" for i in range(4000))
    odd = [None, "", "  \n ", "too few words", "é è\x0bç d", "a b c d e\na b c d e\n\nf", "x" * 50_000,
           "one two # three\n" * 30]
    texts = [*clean, noise, copies, *odd]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rows = sorted(quality.quality_report(docs).collect(), key=lambda r: r.doc_id)
    for row, text in zip(rows, texts):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == by_hand(text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)
    assert [r.kept for r in rows[:4]] == [True] * 4
    assert not rows[4].base_failed and not rows[4].kept  # made-up noise does not compress
    assert not rows[5].kept
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [r.doc_id for r in rows if r.kept]
    assert quality.quality_report(docs.limit(0)).count() == 0


def test_noise_anywhere_in_a_long_text_fails_it(spark):
    clean = prose(30_000, 1)
    noise = base64.b64encode(random.Random(2).randbytes(12_000)).decode()  # made up for the test
    half = len(clean) // 2
    texts = [clean, clean[:half] + " " + noise + " " + clean[half:], clean + " " + noise[:8000], noise[:8000] + " " + clean]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r.doc_id for r in quality.keep_good(docs).collect()] == [0]
