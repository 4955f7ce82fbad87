"""Network connection records: parsing, label coding, feature scaling and
encoding, repeatable splits and class thinning.

Records are headerless comma-separated lines of 41 features and a label
with a trailing dot (``normal.``, ``smurf.``).  Fields 1, 2 and 3 are the
protocol, service and flag; the other 38 features are numbers, kept as one
``array<double>`` column so every job handles them together.

Fitted statistics (means, deviations, category lists, label codes) are
small summaries computed by one distributed aggregate and applied as
literal expressions, so applying them needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.functions.hashing import unit_hash
from brezo.operators.profile import exact_quantiles

N_FIELDS = 42
CATEGORICAL = {"protocol": 1, "service": 2, "flag": 3}
LABEL_FIELD = 41
FEATURE_FIELDS = [0] + list(range(4, 41))
N_FEATURES = len(FEATURE_FIELDS)


def _fields() -> F.Column:
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    return F.split(trimmed, ",", -1)


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the trimmed line split on commas) and ``valid``."""
    return lines.withColumn("fields", _fields()).withColumn(
        "valid", F.size("fields") == N_FIELDS
    )


def parse_connections(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, rejects): valid lines parsed, and lines without 42 fields."""
    s = split_lines(lines)
    f = F.col("fields")
    label = f[LABEL_FIELD]
    records = s.where("valid").select(
        "line_no", "source",
        *[f[i].alias(name) for name, i in CATEGORICAL.items()],
        label.alias("label"),
        attack_flag(label).alias("attack"),
        F.array(*[f[i].try_cast("double") for i in FEATURE_FIELDS]).alias("features"),
    )
    rejects = s.where(~F.col("valid")).select("line_no", "source", "line")
    return records, rejects


def attack_flag(label: F.Column, normal: str = "normal") -> F.Column:
    """0 when the label contains the normal marker, else 1."""
    return F.when(label.contains(normal), F.lit(0)).otherwise(F.lit(1))


def label_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("source", "label").agg(F.count("*").alias("lines"))


# ---------------------------------------------------------------- scaling


def feature_stats(train: DataFrame, sample: bool) -> tuple[list, list]:
    """Per-position mean and deviation over non-null training values."""
    dev = F.stddev_samp if sample else F.stddev_pop
    row = train.agg(
        *[F.avg(F.col("features")[i]).alias(f"m{i}") for i in range(N_FEATURES)],
        *[dev(F.col("features")[i]).alias(f"s{i}") for i in range(N_FEATURES)],
    ).first()
    return [row[f"m{i}"] for i in range(N_FEATURES)], [row[f"s{i}"] for i in range(N_FEATURES)]


def _lit_array(values: list) -> F.Column:
    return F.array(*[F.lit(v).cast("double") for v in values])


def zscore(df: DataFrame, means: list, devs: list, eps: float = 1e-9) -> DataFrame:
    """(x - mean) / (population deviation + eps); null stays null."""
    m, s = _lit_array(means), _lit_array(devs)
    return df.withColumn(
        "features",
        F.transform("features", lambda x, i: (x - m[i]) / (s[i] + F.lit(eps))),
    )


def standard_scale(df: DataFrame, means: list, devs: list) -> DataFrame:
    """(x - mean) / sample deviation, 0.0 where the deviation is 0 or
    undefined; null stays null."""
    m, s = _lit_array(means), _lit_array(devs)
    return df.withColumn(
        "features",
        F.transform(
            "features",
            lambda x, i: F.when(x.isNull(), None)
            .when(s[i].isNull() | (s[i] == 0), F.lit(0.0))
            .otherwise((x - m[i]) / s[i]),
        ),
    )


def nulls_as_zero(col: str = "features") -> F.Column:
    return F.transform(col, lambda x: F.coalesce(x, F.lit(0.0)))


# ---------------------------------------------------------------- coding


def label_codes(train: DataFrame, col: str = "label") -> list[str]:
    """Labels by falling training frequency, ties in ascending text order."""
    rows = train.groupBy(col).count().orderBy(F.desc("count"), F.asc(col)).collect()
    return [r[col] for r in rows]


def index_labels(df: DataFrame, labels: list[str], col: str = "label",
                 out: str = "label_index") -> DataFrame:
    """Code each label by its place in ``labels``; unseen labels get
    ``len(labels)``."""
    codes = F.create_map(*[x for i, lab in enumerate(labels) for x in (F.lit(lab), F.lit(i))])
    return df.withColumn(out, F.coalesce(F.try_element_at(codes, F.col(col)),
                                         F.lit(len(labels))).cast("int"))


def categories(train: DataFrame, col: str) -> list[str]:
    """Distinct training values of a categorical column, ascending."""
    return sorted(r[col] for r in train.select(col).distinct().collect() if r[col] is not None)


def one_hot(col: str, cats: list[str]) -> F.Column:
    """Indicator vector over ``cats`` without the first category; the first
    category and unseen values give all zeros."""
    return F.array(*[(F.col(col) == F.lit(c)).cast("double") for c in cats[1:]]).cast("array<double>")


# ---------------------------------------------------------------- sampling


def split_sides(df: DataFrame, key: str, test: float, seed: int) -> DataFrame:
    """``side`` = 'test' for a repeatable ``test`` share of keys, else 'fit'."""
    return df.withColumn(
        "side", F.when(unit_hash(F.col(key), seed) < test, F.lit("test")).otherwise(F.lit("fit"))
    )


def undersample(df: DataFrame, label: str, key: str, cap: int, seed: int) -> DataFrame:
    """Keep classes of at most ``cap`` rows whole; thin larger classes to
    ``cap`` rows by a hash threshold per class.

    Class sizes are one small summary (a row per class).  Only the few
    dominant classes need a threshold: the exact value at rank ``cap`` among
    the class's hashes, found by counting and not by sorting.  Which rows stay
    depends on keys and seed alone, however the rows are spread out.
    """
    h = unit_hash(F.col(key), seed)
    sizes = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    cut = F.lit(None).cast("double")
    for name in sorted(k for k, n in sizes.items() if n > cap):
        share = max(0, cap - 1) / (sizes[name] - 1) if sizes[name] > 1 else 0.0
        hashes = df.where(F.col(label) == name).select(h.alias("hash"))
        cut = F.when(F.col(label) == name, exact_quantiles(hashes, ["hash"], [share])["hash", share]).otherwise(cut)
    return df.where(cut.isNull() | (h <= cut))
