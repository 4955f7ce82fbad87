"""Text jobs against plain-Python versions written from their definitions,
over the odd copy of the posts (nulls, repeats, long texts)."""

import re
from collections import Counter

import pytest

from brezo.plans import posts as plans

STOP = set(plans.PT.SPANISH_STOPWORDS)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, odd_dir):
    rows = plans._posts(spark, odd_dir).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r["Id"], r)
    return by_id


def _nonnull(texts):
    return {i: r["Texto"] for i, r in texts.items() if r["Texto"] is not None}


def test_extract_matches(spark, odd_dir, texts):
    got = sorted(tuple(r) for r in plans.extract_matches(spark, odd_dir).collect())
    exp = []
    for i, t in _nonnull(texts).items():
        for n, m in enumerate(re.finditer(r"#([\w-]+)", t), 1):
            exp.append((i, n, m.group(0), m.group(1), m.start() + 1, m.end()))
    assert got == sorted(exp)


def test_word_inventory(spark, odd_dir, texts):
    got = {r["word"]: (r["occurrences"], r["posts"]) for r in plans.word_inventory(spark, odd_dir).collect()}
    occ, posts = Counter(), Counter()
    for t in _nonnull(texts).values():
        words = re.findall(r"\w+(?:-\w+)*", t)
        occ.update(words)
        posts.update(set(words))
    assert got == {w: (occ[w], posts[w]) for w in occ}


def test_mask_word(spark, odd_dir, texts):
    got = {r["Id"]: (r["text"], r["masks"]) for r in plans.mask_word(spark, odd_dir).collect()}
    for i, t in _nonnull(texts).items():
        new, n = re.subn(r"(?<!\w)que(?!\w)", "---", t, flags=re.I)
        assert got[i] == (new, n)


def test_extract_dates_and_mentions(spark, odd_dir, texts):
    dates = sorted(tuple(r) for r in plans.extract_dates(spark, odd_dir).collect())
    mentions = sorted(tuple(r) for r in plans.find_name_mentions(spark, odd_dir).collect())
    exp_d, exp_m = [], []
    for i, t in _nonnull(texts).items():
        for n, m in enumerate(re.findall(r"[0-9]{2}[/-][0-9]{2}(?:[/-][0-9]{2,4})?", t), 1):
            exp_d.append((i, n, m))
        pat = r"(?<!\w)(?:[#@]?ana\w*\s+)?[#@]?usuario\w*"
        for n, m in enumerate(re.findall(pat, t, flags=re.I), 1):
            exp_m.append((i, n, m.strip()))
    assert dates == sorted(exp_d)
    assert mentions == sorted(exp_m)


def test_elongated_censored_squeezed(spark, odd_dir, texts):
    elong = {r["word"]: r["occurrences"] for r in plans.elongated_words(spark, odd_dir).collect()}
    cens = {r["word"]: r["occurrences"] for r in plans.censored_words(spark, odd_dir).collect()}
    squeezed = {r["Id"]: r["text"] for r in plans.squeeze_elongation(spark, odd_dir).collect()}
    e, c = Counter(), Counter()
    for i, t in _nonnull(texts).items():
        e.update(w for w in re.findall(r"\w+", t) if re.search(r"(.)\1\1", w))
        c.update(w for w in re.findall(r"[\w*]+", t)
                 if "*" in w and re.match(r"\w", w) and re.search(r"\w$", w))
        assert squeezed[i] == re.sub(r"(\w)\1{2,}", r"\1", t, flags=re.I)
    assert elong == dict(e) and cens == dict(c)


def test_emoji_counts(spark, odd_dir, texts):
    got = {r["code"]: (r["emoji"], r["occurrences"], r["posts"]) for r in plans.emoji_counts(spark, odd_dir).collect()}
    occ, posts = Counter(), Counter()
    for t in _nonnull(texts).values():
        chars = [ch for ch in t if ord(ch) >= 0x10000]
        occ.update(chars)
        posts.update(set(chars))
    assert got == {ord(ch): (ch, occ[ch], posts[ch]) for ch in occ}


#: Made-up posts with the tokens, model tokens and cleaned text that the rules give.
WORKED = [
    ("El 3/4/2023 a las 10:30 pm, sí.",
     ["El", "3/4/2023", "a", "las", "10:30 pm", ",", "sí", "."],
     ["el", "3", "/", "4", "/", "2023", "a", "las", "10", ":", "30", "pm", ",", "sí", "."],
     "sí"),
    ("mira https://a.example/b?c y 5 de mayo de 2021",
     ["mira", "https://a.example/b?c", "y", "5 de mayo de 2021"],
     ["mira", "https://a.example/b?c", "y", "5", "de", "mayo", "de", "2021"],
     "mira"),
    ("Holaaaaaa ONU y... bien-estar 3,5",
     ["Holaaaaaa", "ONU", "y", "...", "bien-estar", "3,5"],
     ["holaaa", "onu", "y", "...", "bien-estar", "3,5"],
     "holaaaaaa onu bien-estar"),
    ("yo@correo.example (no)",
     ["yo@correo.example", "(", "no", ")"],
     ["yo", "@correo", ".", "example", "(", "no", ")"],
     "(no)"),
]


def test_token_rules_on_worked_posts(spark):
    from pyspark.sql import functions as F

    from brezo.operators import text as TX

    posts = spark.createDataFrame([(str(i), w[0]) for i, w in enumerate(WORKED)], "Id string, text string")
    tokens = {}
    for r in sorted(TX.tokenize_corpus(posts).collect(), key=lambda r: r["pos"]):
        tokens.setdefault(int(r["Id"]), []).append(r["token"])
    model = {int(r["Id"]): r["tokens"] for r in TX.tokenize_posts(posts).collect()}
    clean = posts.select("Id", TX.clean_text(F.col("text"), [], plans.PT.SPANISH_STOPWORDS).alias("text"))
    clean = {int(r["Id"]): r["text"] for r in clean.collect()}
    for i, (_, spanish, of_model, cleaned) in enumerate(WORKED):
        assert (tokens[i], model[i], clean[i]) == (spanish, of_model, cleaned)


def test_every_post_is_tokenized_and_cleaned(spark, odd_dir, texts):
    tokens = {r["Id"]: r["tokens"] for r in plans.tokenize_posts(spark, odd_dir).collect()}
    kept = {r["Id"]: r["tokens"] for r in plans.remove_stopwords(spark, odd_dir).collect()}
    clean = {r["Id"]: r["text"] for r in plans.clean_posts(spark, odd_dir).collect()}
    for i, t in _nonnull(texts).items():
        assert len("".join(tokens[i])) <= len("".join(t.lower().split()))
        assert kept[i] == [w for w in tokens[i] if w not in STOP]
        assert not STOP & set(clean[i].split())
    assert set(clean) == set(texts) and all(clean[i] is None for i in set(texts) - set(_nonnull(texts)))


def test_emoji_to_words_counts(spark, odd_dir, texts):
    got = {r["Id"]: (r["text"], r["replaced"]) for r in plans.emoji_to_words(spark, odd_dir).collect()}
    for i, r in texts.items():
        t, n = r["Texto"], 0
        if t is not None:
            for e, name in sorted(plans.EMOJI_NAMES, key=lambda p: -len(p[0])):
                n += t.count(e)
                t = t.replace(e, f" :{name}: ")
        assert got[i] == (t, n)


def test_lexicon_and_sentiment(spark, odd_dir, texts):
    lines = sorted(plans.read_table(spark, odd_dir, "polarity_lexicon").collect(), key=lambda r: r["line_no"])
    lex = {}
    for r in lines:
        s = (r["line"] or "").strip()
        if not s or s.startswith("#") or len(s.split()) != 2:
            continue
        w, p = s.split()
        lex[w] = p
    got_lex = {r["word"]: r["polarity"] for r in plans.scan_lexicon(spark, odd_dir).collect()}
    assert got_lex == lex
    tokens = {r["Id"]: r["tokens"] for r in plans.tokenize_posts(spark, odd_dir).collect()}
    got = {r["Id"]: (r["pos_hits"], r["neg_hits"], r["prediction"]) for r in plans.lexicon_sentiment(spark, odd_dir).collect()}
    for i, r in texts.items():
        toks = tokens.get(i) or []
        p = sum(1 for t in toks if lex.get(t) == "positive")
        n = sum(1 for t in toks if t in lex and lex[t] != "positive")
        assert got[i] == (p, n, "P" if p > n else "N" if n > p else "NONE")


def test_char_ngram_tfidf_small(spark):
    import math

    from brezo.operators import text as TX

    clean = spark.createDataFrame([("1", "abab"), ("2", "abc"), ("3", None)], "Id string, text string")
    train = spark.createDataFrame([("1",), ("2",)], "Id string")
    got = {(r["Id"], r["gram"]): r["weight"] for r in TX.char_ngram_tfidf(clean, train, 2, 3, 100).collect()}
    docs = {"1": "abab", "2": "abc"}
    grams = {i: Counter(t[j:j + n] for n in (2, 3) for j in range(len(t) - n + 1)) for i, t in docs.items()}
    df = Counter(g for c in grams.values() for g in c)
    for i, c in grams.items():
        w = {g: k * (math.log(3 / (1 + df[g])) + 1) for g, k in c.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        for g, v in w.items():
            assert got[(i, g)] == pytest.approx(v / norm)
    assert len(got) == sum(len(c) for c in grams.values())


def test_char_ngram_weights_shuffle_no_grams(spark):
    from brezo.operators import text as TX

    clean = spark.createDataFrame([("1", "abab"), ("2", "abc"), ("2", "bc"), (None, "ab")], "Id string, text string")
    out = TX.char_ngram_tfidf(clean, clean.select("Id").where("Id = '1'"), 2, 2, 1)
    assert [tuple(r) for r in out.orderBy("Id").collect()] == [("1", "ab", 1.0), ("2", "ab", 1.0)]
    weights = out.drop("Id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in weights
