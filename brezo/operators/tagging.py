"""Supervised first-order hidden Markov tagger with additive smoothing
(Rabiner 1989), trained with Spark aggregates and decoded per sentence.

Training counts are hash aggregates.  For cross-fitting (every fold tagged
by a model trained on the other folds) the counts of fold f are the totals
minus the fold's own counts, so all folds train in the same few aggregates.
Only the tag-level tables (start and transition counts, one row per tag or
tag pair) reach the driver; word emissions travel with the tokens through a
join on the word.  Each sentence is decoded by a vectorised Viterbi pass in
``mapInArrow``; a sentence's tokens form one row, bounded by its length.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TAGS = 5000
SENTENCES_AT_ONCE = 200
MOST_EMISSIONS_KEPT = 2_000_000


def cross_fit_tag(tokens: DataFrame, fold_col: str, decode_folds: list | None = None,
                  gamma: float = 0.1) -> DataFrame:
    """Tag every sentence of ``decode_folds`` with a model trained on all
    sentences outside its fold.

    ``tokens`` holds (sent_id, pos, word, tag, <fold_col>), the fold being
    constant per sentence.  Returns (fold, sent_id, pos, word, tag,
    predicted).
    """
    t = tokens.select("sent_id", "pos", "word", "tag", F.col(fold_col).alias("fold"))
    spark = t.sparkSession

    # Tag-level counts per fold: sentences, starts, tags, transitions.
    seqs = t.groupBy("fold", "sent_id").agg(
        F.sort_array(F.collect_list(F.struct("pos", "tag"))).alias("s")
    ).select("fold", F.col("s.tag").alias("tags"))
    sent_rows = seqs.groupBy("fold").count().collect()
    start_rows = seqs.groupBy("fold", F.col("tags")[0].alias("t")).count().collect()
    tag_rows = t.groupBy("fold", "tag").count().collect()
    trans_rows = (
        seqs.select("fold", F.explode(F.arrays_zip(
            F.slice("tags", 1, F.size("tags") - 1).alias("a"),
            F.slice("tags", 2, F.size("tags") - 1).alias("b"))).alias("p"))
        .groupBy("fold", "p.a", "p.b").count().collect()
    )
    folds = sorted({r["fold"] for r in sent_rows})
    decode_folds = folds if decode_folds is None else [f for f in decode_folds if f in folds]

    # Vocabulary per fold: distinct words with a training occurrence.
    word_fold = t.groupBy("word", "fold").count()
    word_total = word_fold.groupBy("word").agg(F.sum("count").alias("total"))
    vocab_all = word_total.count()
    only_in = dict(
        word_fold.join(word_total, "word").where(F.col("count") == F.col("total"))
        .groupBy("fold").count().collect()
    )

    models = {}
    for f in decode_folds:
        tag_n = defaultdict(int)
        for r in tag_rows:
            if r["fold"] != f:
                tag_n[r["tag"]] += r["count"]
        tags = sorted(k for k, v in tag_n.items() if v > 0)
        if len(tags) > MAX_TAGS:
            raise ValueError(f"tagset of {len(tags)} tags exceeds {MAX_TAGS}")
        index = {k: i for i, k in enumerate(tags)}
        n_tags = len(tags)
        sentences = sum(r["count"] for r in sent_rows if r["fold"] != f)
        start = np.zeros(n_tags)
        for r in start_rows:
            if r["fold"] != f and r["t"] in index:
                start[index[r["t"]]] += r["count"]
        trans = np.zeros((n_tags, n_tags))
        for r in trans_rows:
            if r["fold"] != f and r["a"] in index and r["b"] in index:
                trans[index[r["a"]], index[r["b"]]] += r["count"]
        vocab = vocab_all - only_in.get(f, 0)
        tag_count = np.array([tag_n[k] for k in tags], dtype=float)
        models[str(f)] = {
            "tags": tags,
            "log_start": np.log((start + gamma) / (sentences + gamma * n_tags)),
            "log_trans": np.log((trans + gamma) / (trans.sum(axis=1, keepdims=True) + gamma * n_tags)),
            "emit_den": tag_count + gamma * (vocab + 1),
        }

    # Emission counts: per word the total per tag and the per-fold counts.
    wt = t.groupBy("word", "fold", "tag").count()
    word_tags = wt.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.concat_ws("\u0001", F.col("fold").cast("string"), "tag"), "count"
        ))).alias("by_fold_tag")
    )
    targets = t.where(F.col("fold").isin(decode_folds))
    sent = targets.join(word_tags, "word", "left").groupBy("fold", "sent_id").agg(
        F.collect_list(F.struct("pos", "word", "tag", "by_fold_tag")).alias("toks")
    )
    bc = spark.sparkContext.broadcast(models)
    schema = "fold string, sent_id long, pos int, word string, tag string, predicted string"
    names = ["fold", "sent_id", "pos", "word", "tag", "predicted"]
    types = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]

    def decode(batches):
        mods, known = bc.value, {}
        for batch in batches:
            # Few sentences at a time become Python objects: a batch of them takes gigabytes.
            for start in range(0, batch.num_rows, SENTENCES_AT_ONCE):
                out = []
                for row in batch.slice(start, SENTENCES_AT_ONCE).to_pylist():
                    fold, toks = row["fold"], sorted(row["toks"], key=lambda tok: tok["pos"])
                    m = mods[fold]
                    if len(known) * len(m["tags"]) > MOST_EMISSIONS_KEPT:
                        known.clear()
                    emis = _emissions(toks, fold, m, gamma, known)
                    best = _lexicographic_viterbi(m["log_start"], m["log_trans"], emis)
                    for tok, k in zip(toks, best):
                        out.append((fold, row["sent_id"], tok["pos"], tok["word"], tok["tag"], m["tags"][k]))
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    typed = sent.select(F.col("fold").cast("string").alias("fold"), "sent_id", "toks")
    return typed.mapInArrow(decode, schema)


def _emissions(toks, fold, model, gamma, known):
    """Log P(word | tag) for each token and training tag; unseen pairs get
    the smoothing mass, unseen words share the extra vocabulary slot.
    ``known`` keeps the values of words met before, by fold and word."""
    tags = model["tags"]
    den = model["emit_den"]
    out = np.empty((len(toks), len(tags)))
    fold_key = str(fold)
    for i, tok in enumerate(toks):
        if (fold, tok["word"]) in known:
            out[i] = known[fold, tok["word"]]
            continue
        counts = np.zeros(len(tags))
        entries = tok["by_fold_tag"]
        if entries is not None:
            items = entries.items() if isinstance(entries, dict) else entries
            per_tag = defaultdict(int)
            for key, n in items:
                f, tag = key.split("\u0001", 1)
                if f != fold_key:
                    per_tag[tag] += n
            for j, tag in enumerate(tags):
                counts[j] = per_tag.get(tag, 0)
        out[i] = known[fold, tok["word"]] = np.log((counts + gamma) / den)
    return out


def _lexicographic_viterbi(log_start, log_trans, emis):
    """Best tag sequence; among equally probable ones the smallest in tag
    order position by position.  A backward max-product pass gives each
    suffix's best score; a forward pass then picks the smallest tag that
    still reaches the optimum."""
    n, k = emis.shape
    back = np.zeros((n, k))
    for i in range(n - 2, -1, -1):
        back[i] = np.max(log_trans + (emis[i + 1] + back[i + 1])[None, :], axis=1)
    first = log_start + emis[0] + back[0]
    best = first.max()
    seq = [int(np.flatnonzero(first >= best - _tol(best))[0])]
    for i in range(1, n):
        prev = seq[-1]
        target = back[i - 1][prev]
        cont = log_trans[prev] + emis[i] + back[i]
        seq.append(int(np.flatnonzero(cont >= target - _tol(target))[0]))
    return seq


def _tol(x: float) -> float:
    return 1e-9 * max(1.0, math.fabs(x))


def brute_force_tag(log_start, log_trans, emis):
    """Exhaustive search for tests: the lexicographically smallest best path."""
    import itertools

    n, k = emis.shape
    best, best_seq = -math.inf, None
    # product() walks sequences in lexicographic order, so the first
    # sequence reaching the maximum is the smallest one.
    for seq in itertools.product(range(k), repeat=n):
        s = log_start[seq[0]] + emis[0][seq[0]]
        for i in range(1, n):
            s += log_trans[seq[i - 1], seq[i]] + emis[i][seq[i]]
        if best_seq is None or s > best + _tol(best):
            best, best_seq = s, list(seq)
    return best_seq


def token_accuracy(tagged: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Share of tokens whose predicted tag equals the gold tag."""
    g = tagged.groupBy(*(by or []))
    return g.agg(
        F.count_distinct("sent_id").alias("sentences"),
        F.count("*").alias("tokens"),
        F.avg((F.col("predicted") == F.col("tag")).cast("double")).alias("accuracy"),
    )
