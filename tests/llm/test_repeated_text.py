import random
from collections import Counter

from brezo.llm import repeated_text


def by_hand(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        covered = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = [True] * length
        runs, start = [], None
        for i, c in enumerate([*covered, False]):
            if c and start is None:
                start = i
            if not c and start is not None:
                runs.append((start, i))
                start = None
        out.append((runs, bytes(b for b, c in zip(t, covered) if not c)))
    return out


def test_equals_counting_all_strings(spark):
    pick = random.Random(6)
    fill = lambda n, letters="abcdefghij é\n\0": "".join(pick.choices(letters, k=n))
    passages = [fill(n) for n in (95, 100, 101, 180, 700)]
    texts = [None, "", fill(99), "x" * 300, "ab" * 200, passages[4], passages[4]]
    for _ in range(60):
        text = fill(pick.randint(0, 150))
        for _ in range(pick.randint(0, 3)):
            passage = list(pick.choice(passages))
            if pick.random() < 0.6:
                passage[pick.randrange(len(passage))] = "#"
            text += "".join(passage[pick.randint(0, 20) :]) + fill(pick.choice([0, 3, 200]))
        texts.append(text)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    rows = sorted(repeated_text.remove_repeated_text(docs, 100).collect(), key=lambda r: r.doc_id)
    expected = by_hand([(t or "").encode() for t in texts], 100)
    for r, (runs, kept), text in zip(rows, expected, texts):
        assert [(s.start, s.end) for s in r.removed] == runs
        assert bytes(r.kept) == kept and r.n_bytes == len((text or "").encode())
    assert repeated_text.remove_repeated_text(docs.limit(0), 100).count() == 0


def test_repeated_rows_are_copies(spark):
    text = "".join(random.Random(1).choices("abcdef", k=150))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "other")], "doc_id long, text string")
    rows = repeated_text.remove_repeated_text(docs, 100).collect()
    assert sorted(len(r.kept) for r in rows) == [0, 0, 5]
