import random
import re

import corpus_pipeline
from brezo.llm import near_duplicates
from brezo.llm.components import connected_components


def roots_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    pick = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, n) for n in range(101, 160)]
    links += [(pick.randint(200, 400), pick.randint(200, 400)) for _ in range(150)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots_of({n for link in links for n in link}, links)
    assert found == {n: r for n, r in expected.items() if n != r}


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_comparing_all_pairs(spark):
    pick = random.Random(2)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n", "one", "ONE", "one two three", "É a b", "é a b"]
    for group in range(20):
        original = [word() for _ in range(pick.choice([8, 80, 200, 400]))]
        for _ in range(pick.choice([2, 4, 30])):
            copy = list(original)
            for _ in range(pick.choice([0, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    original = [word() for _ in range(150)]
    for _ in range(150):  # most of these are close to each other, but not close enough
        copy = list(original)
        for _ in range(pick.randint(1, 9)):
            copy[pick.randrange(len(copy))] = word()
        texts.append(" ".join(copy))
    texts += [" ".join([word() for _ in range(40)] + passage + [word() for _ in range(40)]) for _ in range(60)]
    pick.shuffle(texts)
    sets = [shingles(t) for t in texts]
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    expected = roots_of(range(len(texts)), links)
    assert len(set(expected.values())) < len(texts) - 100

    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id int, text string, node int, value string")
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)

    repeated = docs.union(docs.limit(20))
    kept = near_duplicates.keep_one_of_each(repeated)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "other"), (None, "alone")], "doc_id long, text string")
    rows = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert rows == {(None, 3, False), (3, 3, True), (None, None, True)}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_one_copy_stays_whatever_the_ids(spark):
    words = [f"word{i}" for i in range(100)]
    changed = lambda *places: " ".join("new" if i in places else w for i, w in enumerate(words))
    for first, second in ((7, 7), (None, None), (None, 7)):
        docs = spark.createDataFrame([(first, changed()), (second, changed(50)), (8, "other")], "doc_id long, text string")
        assert near_duplicates.keep_one_of_each(docs).count() == 2
    docs = spark.createDataFrame([(1, changed()), (2, changed(30, 60))], "doc_id long, text string")  # 81 percent alike
    assert [r.doc_id for r in corpus_pipeline.without_near_duplicates(spark, docs, "").collect()] == [1]
