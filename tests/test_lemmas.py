"""Dictionary forms of corpus words."""

from brezo.operators.corpus import lemmatize_tokens
from brezo.plans import corpus


def test_order_of_candidates(spark):
    words = ["Canto", "FUE", "cantaba", "luces", "x", "mesas", "iba", None]
    tokens = spark.createDataFrame([(1, i, w) for i, w in enumerate(words)], "sent_id long, pos int, word string")
    lemmas = spark.createDataFrame([("canto",), ("cantar",), ("ser",), ("luz",), ("mesa",), ("mesar",)], "lemma string")
    irregular = spark.createDataFrame(
        [(1, "fue", "ir"), (3, "Fue", "mesa"), (2, "fue", "Ser"), (4, "canto", "cantar")],
        "line_no long, form string, lemma string")
    rules = spark.createDataFrame(
        [(1, "ces", "z"), (3, "s", ""), (2, "s", "r"), (4, "aba", "ar"), (5, "iba", "ser")],
        "rule_no long, suffix string, replacement string")
    found = {r.pos: r.lemma for r in lemmatize_tokens(tokens, lemmas, irregular, rules).collect()}
    assert found == {0: "canto", 1: "ser", 2: "cantar", 3: "luz", 4: None, 5: "mesar", 6: "ser", 7: None}


def test_no_token_is_lost(spark, tiny):
    found = corpus.lemmatize_corpus(spark, tiny)
    assert found.columns == ["sent_id", "pos", "word", "lemma"]
    assert found.count() == corpus.explode_tagged(spark, tiny).count()
    assert found.where("lemma is not null").count() > 0
