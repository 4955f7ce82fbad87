import random

from pyspark.sql import functions as F

from brezo.llm import line_dedup


def test_drops_lines_that_much_of_a_host_repeats(spark):
    rows = [(i, f"Home | About\n  text {i}\n\nline {i // 2}\nHome | About ", "big", 1) for i in range(40)]
    rows += [(100 + i, "copied page\nof two lines", "big", 1) for i in range(30)]
    rows += [(200 + i, f"Home | About\ntext {i}", "small", 1) for i in range(5)]
    rows += [(300, None, "big", 1), (301, "", "big", 1), (302, "Home | About\nx", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lines int")
    result = line_dedup.drop_boilerplate(docs)
    assert result.schema == docs.schema
    texts = {r.doc_id: r.text for r in result.collect()}
    assert len(texts) == len(rows)
    for i, before, source, _ in rows:
        expected = f"  text {i}\n\nline {i // 2}" if i < 40 else f"text {i - 200}" if source == "small" else before
        assert texts[i] == expected
    assert line_dedup.drop_boilerplate(docs.limit(0)).count() == 0


def test_counts_changed_copies_once_on_hosts_of_any_size(spark):
    pick = random.Random(4)
    word = lambda: "".join(pick.choices("abcdefgh", k=5))
    line = lambda n: " ".join(word() for _ in range(n))
    menu = "Home | About | Contact"
    rows = [(i, f"{menu}\n{line(50)}\n{line(40)}", "site") for i in range(19)]
    original = [line(40) for _ in range(8)]
    for i in range(100, 160):
        copy = list(original)
        copy[i % 8] = " ".join([word(), *copy[i % 8].split()[1:]])
        rows.append((i, "\n".join([menu, *copy]), "site"))
    texts = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()}
    assert texts == {i: text.removeprefix(menu + "\n") for i, text, _ in rows}


def test_texts_are_cut_into_words_once(spark):
    sketches = spark.createDataFrame([("a b c d e f",)], "text string").select(line_dedup._sketch(F.col("text")).alias("sketch"))
    assert sketches._jdf.queryExecution().analyzed().toString().count("split(") == 1
