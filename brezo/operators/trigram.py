"""Second-order (trigram) hidden Markov tagger in the manner of TnT
(Brants 2000): unigram, bigram and trigram tag models mixed with weights
from deleted interpolation, lexical probabilities from word-tag counts,
and unknown words tagged ``Unk``.

Counting and the interpolation weights are Spark aggregates and joins;
only tag-level tables (one row per observed tag n-gram) reach the driver.
Word-tag counts travel with the tokens through a join on the word, and
each sentence is decoded exactly (Viterbi over tag pairs) in
``mapInPandas``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOS = "<S>"
UNKNOWN = "Unk"
MAX_NGRAMS = 5_000_000


def _sequences(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy("sent_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "tag"))).alias("s")
    ).select("sent_id", F.concat(F.array(F.lit(BOS), F.lit(BOS)), F.col("s.tag")).alias("seq"))


def _ngrams(seqs: DataFrame, n: int) -> DataFrame:
    """Counts of tag n-grams (n = 1, 2, 3) ending on a real tag."""
    size = F.size("seq")
    # Position of the i-th tag of an n-gram whose last tag is the first real one.
    parts = [F.slice("seq", F.lit(i + 4 - n), size - 2).alias(f"t{i}") for i in range(n)]
    return seqs.select(F.explode(F.arrays_zip(*parts)).alias("g")).groupBy(
        *[F.col(f"g.t{i}").alias(f"t{i}") for i in range(n)]).count()


def train_trigram(train_tokens: DataFrame) -> dict:
    """Tag n-gram counts and interpolation weights of a training corpus
    ``(sent_id, pos, word, tag)``."""
    seqs = _sequences(train_tokens)
    uni, bi, tri = (_ngrams(seqs, n) for n in (1, 2, 3))
    total = train_tokens.count()
    sentences = seqs.count()
    # Deleted interpolation: each observed trigram votes, with its count,
    # for the n-gram order that predicts it best once it is left out.
    hist2 = bi.select(F.col("t0").alias("h0"), F.col("t1").alias("h1"), F.col("count").alias("f12"))
    pair = bi.select(F.col("t0").alias("t1"), F.col("t1").alias("t2"), F.col("count").alias("f23"))
    single2 = uni.select(F.col("t0").alias("t1"), F.col("count").alias("f2"))
    single3 = uni.select(F.col("t0").alias("t2"), F.col("count").alias("f3"))
    start_hist = seqs.sparkSession.createDataFrame([(BOS, sentences)], "t1 string, f2 long")
    t = (
        tri.join(hist2, (F.col("t0") == F.col("h0")) & (F.col("t1") == F.col("h1")), "left")
        .join(pair, ["t1", "t2"], "left")
        .join(single2.unionByName(start_hist), "t1", "left")
        .join(single3, "t2", "left")
    )

    def ratio(num, den):
        return F.when(F.coalesce(den, F.lit(0)) - 1 > 0, (num - 1) / (den - 1)).otherwise(F.lit(0.0))

    c3 = ratio(F.col("count"), F.col("f12"))
    c2 = ratio(F.coalesce(F.col("f23"), F.lit(0)), F.col("f2"))
    c1 = ratio(F.coalesce(F.col("f3"), F.lit(0)), F.lit(total))
    w = t.select(
        F.when((c3 >= c2) & (c3 >= c1), 3).when(c2 >= c1, 2).otherwise(1).alias("k"), "count"
    ).groupBy("k").agg(F.sum("count").alias("votes")).collect()
    votes = {r["k"]: r["votes"] for r in w}
    norm = sum(votes.values()) or 1
    lambdas = tuple(votes.get(k, 0) / norm for k in (1, 2, 3))

    rows = {n: df.collect() for n, df in ((1, uni), (2, bi), (3, tri))}
    if sum(len(v) for v in rows.values()) > MAX_NGRAMS:
        raise ValueError("tag n-gram tables too large to ship as model parameters")
    unigram = {r["t0"]: r["count"] for r in rows[1]}
    bigram = {(r["t0"], r["t1"]): r["count"] for r in rows[2]}
    trigram = {(r["t0"], r["t1"], r["t2"]): r["count"] for r in rows[3]}
    history1 = dict(unigram)
    history1[BOS] = sentences
    history2 = {}
    for (a, b), n in bigram.items():
        history2[(a, b)] = n
    history2[(BOS, BOS)] = sentences
    return {
        "lambdas": lambdas, "total": total, "tags": sorted(unigram),
        "unigram": unigram, "bigram": bigram, "trigram": trigram,
        "history1": history1, "history2": history2,
    }


def transition(model: dict, t1: str, t2: str, t3: str) -> float:
    """Interpolated P(t3 | t1, t2)."""
    l1, l2, l3 = model["lambdas"]
    p1 = model["unigram"].get(t3, 0) / model["total"]
    h1 = model["history1"].get(t2, 0)
    p2 = model["bigram"].get((t2, t3), 0) / h1 if h1 else 0.0
    h2 = model["history2"].get((t1, t2), 0)
    p3 = model["trigram"].get((t1, t2, t3), 0) / h2 if h2 else 0.0
    return l1 * p1 + l2 * p2 + l3 * p3


def decode(model: dict, words: list[str], lexicon: list[dict | None]) -> list[str]:
    """Best tag sequence for one sentence.  ``lexicon[i]`` maps the i-th
    word's training tags to counts (None for an unknown word, tagged Unk)."""
    unigram = model["unigram"]
    states = {(BOS, BOS): (0.0, [])}
    for i, _ in enumerate(words):
        entry = lexicon[i]
        nxt = {}
        if not entry:
            for (a, b), (score, path) in sorted(states.items()):
                key = (b, UNKNOWN)
                if key not in nxt or score > nxt[key][0]:
                    nxt[key] = (score, path + [UNKNOWN])
        else:
            for (a, b), (score, path) in sorted(states.items()):
                for tag in sorted(entry):
                    p = transition(model, a, b, tag)
                    e = entry[tag] / unigram[tag]
                    if p <= 0 or e <= 0:
                        continue
                    s = score + math.log(p) + math.log(e)
                    key = (b, tag)
                    if key not in nxt or s > nxt[key][0]:
                        nxt[key] = (s, path + [tag])
            if not nxt:
                # No tag reachable: keep going from every state with the
                # word's most frequent tag.
                best = max(sorted(entry), key=lambda t: entry[t])
                for (a, b), (score, path) in sorted(states.items()):
                    key = (b, best)
                    if key not in nxt or score > nxt[key][0]:
                        nxt[key] = (score, path + [best])
        states = nxt
    return max(sorted(states.values(), key=lambda v: v[1]), key=lambda v: v[0])[1]


def trigram_tag(model: dict, train_tokens: DataFrame, sentences: DataFrame) -> DataFrame:
    """Tag the tokens ``(sent_id, pos, word, tag)`` of held-out sentences."""
    lex = train_tokens.groupBy("word", "tag").count().groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "count"))).alias("lex"))
    grouped = sentences.join(lex, "word", "left").groupBy("sent_id").agg(
        F.collect_list(F.struct("pos", "word", "tag", "lex")).alias("toks"))
    bc = sentences.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = bc.value
        for pdf in batches:
            out = []
            for sid, toks in zip(pdf["sent_id"], pdf["toks"]):
                toks = sorted(toks, key=lambda t: t["pos"])
                lexicon = [dict(t["lex"].items() if isinstance(t["lex"], dict) else t["lex"])
                           if t["lex"] is not None else None for t in toks]
                pred = decode(m, [t["word"] for t in toks], lexicon)
                out += [(sid, t["pos"], t["word"], t["tag"], p) for t, p in zip(toks, pred)]
            yield pd.DataFrame(out, columns=["sent_id", "pos", "word", "tag", "predicted"])

    return grouped.mapInPandas(run, "sent_id long, pos int, word string, tag string, predicted string")


def brute_force(model: dict, words: list[str], lexicon: list[dict | None]) -> list[str]:
    """Exhaustive search with the same scores, for tests on short input."""
    import itertools

    options = [sorted(e) if e else [UNKNOWN] for e in lexicon]
    best, best_path = -math.inf, None
    for path in itertools.product(*options):
        s, hist, ok = 0.0, (BOS, BOS), True
        for tag, entry in zip(path, lexicon):
            if entry:
                p = transition(model, hist[0], hist[1], tag)
                e = entry[tag] / model["unigram"][tag]
                if p <= 0 or e <= 0:
                    ok = False
                    break
                s += math.log(p) + math.log(e)
            hist = (hist[1], tag)
        if ok and s > best:
            best, best_path = s, list(path)
    return best_path
