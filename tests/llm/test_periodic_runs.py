import random

from brezo.llm import periodic_runs


def by_definition(words):
    """Every run, found by comparing the words of each period one by one."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            run = words[start : start + length]
            if length >= max(6, 4 * period) and all(run[d:] != run[:-d] for d in range(1, period)):
                found.append((start, length, period))
            at += at == start
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive_texts(count):
    """Made-up texts of one-letter words, most of them repeated stretches."""
    pick = random.Random(5)
    for _ in range(count):
        words = []
        while len(words) < pick.randint(0, 120):
            unit = [pick.choice("abcé") for _ in range(pick.randint(1, 12))]
            words += (unit * 7)[: pick.randint(1, 7 * len(unit))] if pick.random() < 0.6 else unit
        yield words


def test_tiles_join_up(monkeypatch):
    monkeypatch.setattr(periodic_runs, "TILE_WORDS", 4)
    for words in repetitive_texts(500):
        agree = {(period, i) for period, start, end in periodic_runs.agreements(words) for i in range(start, end)}
        found = by_definition(words)
        assert {(p, i) for s, length, p in found for i in range(s, s + length - p)} <= agree
        assert all(words[i] == words[i + p] for p, i in agree)


def test_runs_and_what_remains(spark):
    texts = [" \n\x0b".join(w) for w in repetitive_texts(300)]
    texts += [None, "", " \t ", "go " * 9000, "one two " * 4, "one two " * 4]
    docs = spark.createDataFrame(
        [(i or None, t, "x", 1) for i, t in enumerate(texts)], "id long, body string, runs string, key int")
    rows = {r.doc_id or 0: r for r in periodic_runs.collapse_runs(docs, "id", "body").collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [tuple(r) for r in rows[i].runs]
        if text == "go " * 9000:
            assert runs == [(0, 9000, 1)]
        else:
            assert runs == by_definition(words)
        dropped = {n for s, length, p in runs for n in range(s + p, s + length)}
        assert rows[i].collapsed == b" ".join(w for n, w in enumerate(words) if n not in dropped).decode()
    assert periodic_runs.collapse_runs(docs.limit(0), "id", "body").count() == 0


def test_repeated_rows_stay(spark):
    docs = spark.createDataFrame([(1, "a " * 8), (1, "a " * 8), (None, "a " * 8), (None, "b")], "doc_id long, text string")
    assert sorted(r.collapsed for r in periodic_runs.collapse_runs(docs).collect()) == ["a", "a", "a", "b"]
