import math

import numpy as np
import pytest

from brezo.operators import corpus as C
from brezo.operators import tagging as TG
from brezo.plans import corpus as plans
from brezo.plans import oracle
from tests.helpers import assert_same, duck

JOBS = ["explode_tagged", "tag_frequencies", "word_tag_profile", "tag_bigrams",
        "lexical_probabilities", "reduce_tagset"]

# The hand-worked example sentence (two spaces after the eighth token).
SENTENCE = ("El/DT perro/N come/V carne/N de/P la/DT carnicería/N  y/C de/P la/DT "
            "nevera/N y/C canta/V el/DT la/N la/N la/N ./Fp")


@pytest.mark.parametrize("job", JOBS)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, folder, job):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(plans, job)(spark, data_dir), duck(data_dir, oracle.statement(job)))


def test_hand_worked_sentence(spark):
    sents = spark.createDataFrame([(1, SENTENCE)], "sent_id long, text string")
    tokens = C.explode_tagged(sents)
    freq = {r["tag"]: r["tokens"] for r in C.tag_frequencies(tokens).collect()}
    assert freq == {"N": 7, "DT": 4, "C": 2, "P": 2, "V": 2, "Fp": 1}
    bigrams = {(r["first"], r["second"]): r["count"] for r in C.tag_bigrams(sents).collect()}
    assert sum(bigrams.values()) == 19 and bigrams[("DT", "N")] == 4 and bigrams[("N", "N")] == 2
    probs = {(r["word"], r["tag"]): r for r in C.lexical_probabilities(tokens).collect()}
    assert math.isclose(probs[("la", "DT")]["p_tag_given_word"], 2 / 5)
    assert math.isclose(probs[("la", "N")]["p_word_given_tag"], 3 / 7)


def test_last_slash_splits_word_and_tag(spark):
    sents = spark.createDataFrame([(1, "  1/2/Z   nada  x/Y ")], "sent_id long, text string")
    rows = [(r["pos"], r["word"], r["tag"]) for r in C.explode_tagged(sents).orderBy("pos").collect()]
    assert rows == [(0, "1/2", "Z"), (1, "x", "Y")]


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    k, n = 3, 4
    # Coarse values make exact ties common, exercising the tie rule.
    log_start = np.log(rng.integers(1, 3, k) / 4)
    log_trans = np.log(rng.integers(1, 3, (k, k)) / 4)
    emis = np.log(rng.integers(1, 3, (n, k)) / 4)
    assert TG._lexicographic_viterbi(log_start, log_trans, emis) == TG.brute_force_tag(
        log_start, log_trans, emis)


def test_hmm_tagger_runs_and_learns(spark, sf001):
    tagged = plans.hmm_tagger(spark, sf001)
    acc = TG.token_accuracy(tagged).first()["accuracy"]
    assert acc > 0.5


def test_cross_validation_folds_cover_all(spark, sf001):
    folds = plans.tagger_cross_validation(spark, sf001).collect()
    total = plans.explode_tagged(spark, sf001).count()
    assert len(folds) == 10 and sum(r["tokens"] for r in folds) == total


def _reference_hmm(train, test, g=0.1):
    """Plain-Python counts and exhaustive decoding, straight from the model's
    definition, for short sentences."""
    from collections import Counter

    tags = sorted({t for s in train for _, t in s})
    vocab = {w for s in train for w, _ in s}
    start = Counter(s[0][1] for s in train)
    trans = Counter((a[1], b[1]) for s in train for a, b in zip(s, s[1:]))
    emit = Counter((t, w) for s in train for w, t in s)
    tag_n = Counter(t for s in train for _, t in s)
    n_t = len(tags)
    ls = np.log([(start[t] + g) / (len(train) + g * n_t) for t in tags])
    out_n = {a: sum(trans[(a, b)] for b in tags) for a in tags}
    lt = np.log([[(trans[(a, b)] + g) / (out_n[a] + g * n_t) for b in tags] for a in tags])
    result = []
    for s in test:
        em = np.log([[(emit[(t, w)] + g) / (tag_n[t] + g * (len(vocab) + 1)) for t in tags]
                     for w, _ in s])
        result.append([tags[k] for k in TG.brute_force_tag(ls, lt, em)])
    return result


def test_hmm_matches_reference_model(spark):
    rng = np.random.default_rng(7)
    words, tags = ["a", "b", "c", "d", "e"], ["N", "V", "D"]
    rows = []
    for sid in range(60):
        n = int(rng.integers(1, 5))
        text = " ".join(f"{rng.choice(words)}/{rng.choice(tags)}" for _ in range(n))
        rows.append((sid, text))
    # An unseen word in a held-out sentence.
    rows.append((70, "zz/N a/V"))
    sents = spark.createDataFrame(rows, "sent_id long, text string")
    tokens = C.explode_tagged(sents).withColumn(
        "side", C.F.when(C.F.col("sent_id") % 10 == 0, "test").otherwise("train"))
    got = {}
    for r in TG.cross_fit_tag(tokens, "side", decode_folds=["test"]).collect():
        got.setdefault(r["sent_id"], []).append((r["pos"], r["predicted"]))
    parsed = {sid: [tuple(p.rsplit("/", 1)) for p in text.split()] for sid, text in rows}
    train = [parsed[s] for s in parsed if s % 10 != 0]
    test_ids = sorted(s for s in parsed if s % 10 == 0)
    expected = _reference_hmm(train, [parsed[s] for s in test_ids])
    for sid, exp in zip(test_ids, expected):
        assert [p for _, p in sorted(got[sid])] == exp


def test_trigram_decoder_matches_brute_force(spark):
    from brezo.operators import trigram as TT

    rng = np.random.default_rng(11)
    words, tags = ["a", "b", "c", "d"], ["N", "V", "D"]
    rows = []
    for sid in range(80):
        n = int(rng.integers(1, 6))
        rows.append((sid, " ".join(f"{rng.choice(words)}/{rng.choice(tags)}" for _ in range(n))))
    sents = spark.createDataFrame(rows, "sent_id long, text string")
    model = TT.train_trigram(C.explode_tagged(sents))
    assert abs(sum(model["lambdas"]) - 1) < 1e-9
    lex = {}
    for _, text in rows:
        for piece in text.split():
            w, t = piece.rsplit("/", 1)
            lex.setdefault(w, {}).setdefault(t, 0)
            lex[w][t] += 1
    for sentence in (["a", "b"], ["c", "zz", "a", "d"], ["d", "d", "b", "a", "c"]):
        lexicon = [lex.get(w) for w in sentence]
        assert TT.decode(model, sentence, lexicon) == TT.brute_force(model, sentence, lexicon)


def test_trigram_tagger_learns(spark, sf001):
    tagged = plans.trigram_tagger(spark, sf001)
    assert TG.token_accuracy(tagged).first()["accuracy"] > 0.5


def test_cross_fitting_matches_per_fold_training(spark):
    rng = np.random.default_rng(21)
    words, tags = ["a", "b", "c", "d", "e", "f"], ["N", "V", "D", "P"]
    rows = []
    for sid in range(40):
        n = int(rng.integers(1, 5))
        rows.append((sid, " ".join(f"{rng.choice(words)}/{rng.choice(tags)}" for _ in range(n))))
    sents = spark.createDataFrame(rows, "sent_id long, text string")
    tokens = C.explode_tagged(sents).withColumn("fold", (C.F.col("sent_id") % 3).cast("int"))
    got = {}
    for r in TG.cross_fit_tag(tokens, "fold").collect():
        got.setdefault(r["sent_id"], []).append((r["pos"], r["predicted"]))
    parsed = {sid: [tuple(p.rsplit("/", 1)) for p in text.split()] for sid, text in rows}
    for f in range(3):
        train = [parsed[s] for s in parsed if s % 3 != f]
        test_ids = sorted(s for s in parsed if s % 3 == f)
        expected = _reference_hmm(train, [parsed[s] for s in test_ids])
        for sid, exp in zip(test_ids, expected):
            assert [p for _, p in sorted(got[sid])] == exp


def test_tags_do_not_depend_on_how_many_sentences_are_decoded_at_once(spark, monkeypatch):
    rows = [(s, p, w, t, "test" if s % 3 == 0 else "train") for s in range(12)
            for p, (w, t) in enumerate([("la", "d"), (f"casa{s % 4}", "n"), ("la", "p"), ("ve", "v")][s % 2:])]
    tokens = spark.createDataFrame(rows, "sent_id long, pos int, word string, tag string, side string").coalesce(1)

    def tagged():
        return sorted(map(tuple, TG.cross_fit_tag(tokens, "side").collect()))

    whole = tagged()
    monkeypatch.setattr(TG, "SENTENCES_AT_ONCE", 1)
    monkeypatch.setattr(TG, "MOST_EMISSIONS_KEPT", 0)
    assert tagged() == whole and len(whole) == len(rows)
