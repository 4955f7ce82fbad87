import random

from brezo.llm import decontamination


def test_finds_copied_items_and_nothing_else(spark):
    pick = random.Random(3)
    word = lambda: "".join(pick.choices("abcdefgh", k=4))
    items = [[word() for _ in range(n)] for n in (12, 30, 60)]
    plain = lambda n: [word() for _ in range(n)]
    changed = list(items[1])
    for at in (5, 13, 21):
        changed[at] = "other"
    shortened = plain(20) + items[2][:35]
    texts = {1: plain(50) + items[0] + plain(9), 2: plain(3) + changed, 3: shortened, 4: plain(500),
             5: plain(40) + items[2][:20] + plain(40), 6: [w.upper() for w in items[0]], 7: items[0] + plain(5) + items[1],
             8: plain(3), 9: []}
    rows = [(k, "\n".join([" ".join(w[:7]), " ".join(w[7:])]), 0) for k, w in texts.items()] + [(10, None, 0), (None, " ".join(items[2]), 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, at int")
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate(items)] + [(8, "too short to tell"), (9, None)], "item_id long, text string")
    found = decontamination.contaminated_documents(docs.union(docs.limit(2)), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_matched) for r in found} == {
        (1, 0, 12), (2, 1, 27), (3, 2, 35), (6, 0, 12), (7, 0, 12), (7, 1, 30), (None, 2, 60), (5, 2, 20)}
    assert len(found) == 8
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.schema == docs.schema
    assert sorted(r.doc_id for r in left.collect()) == [4, 8, 9, 10]
    assert decontamination.contaminated_documents(docs.limit(0), benchmark).count() == 0
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)


def test_finds_passages_broken_copies_and_short_items(spark):
    pick = random.Random(5)
    plain = lambda n: ["".join(pick.choices("abcdefgh", k=4)) for _ in range(n)]
    long, middle, short = plain(200), plain(60), plain(5)
    texts = {
        1: plain(30) + long[70:120] + plain(30),
        2: plain(9) + middle[:20] + ["new"] + middle[20:40] + ["new"] + middle[40:] + plain(9),
        3: plain(20) + short,
        4: plain(20) + short[:4] + plain(5),
        5: plain(20) + long[30:39] + plain(20),
        6: short,
        7: [w for k in range(0, 60, 10) for w in middle[k : k + 10] + plain(200)],
    }
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in texts.items()], "doc_id int, text string")
    benchmark = spark.createDataFrame(
        [(i, " ".join(w)) for i, w in enumerate((long, middle, short))] + [(3, ""), (4, None)], "item_id int, text string")
    found = decontamination.contaminated_documents(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.n_matched) for r in found} == {(1, 0, 50), (2, 1, 60), (3, 2, 5), (6, 2, 5), (7, 1, 60)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()) == [4, 5]
