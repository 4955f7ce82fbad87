"""A first look at an unfamiliar CSV file: what each column holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brezo.session import materialize

#: Texts that stand for a missing value.
MISSING = ["", "NA"]
_WHOLE = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def profile_columns(table: DataFrame) -> DataFrame:
    """Position, name, type, present and missing values and distinct values of
    each column of a table of texts.

    The type is the first of bigint, double and string that fits all present
    values; values count as distinct if they differ as that type.  The texts of
    each column are counted first, so a value that fills much of a column is
    one row from there on.
    """
    names = table.columns
    cells = table.select(F.posexplode(F.array(*[table[f"`{n}`"] for n in names])).alias("position", "value"))
    present = F.when(~F.col("value").isin(*MISSING), F.col("value"))
    texts = materialize(cells.groupBy("position", present.alias("value")).agg(F.count("*").alias("n")))

    whole = F.when(F.col("value").rlike(_WHOLE), F.col("value").try_cast("bigint"))
    decimal = F.when(F.col("value").rlike(_DECIMAL), F.col("value").try_cast("double")) + 0.0  # -0 is 0
    fits = lambda number: F.every(F.col("value").isNull() | number.isNotNull())
    found = texts.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("present"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.when(F.count("value") == 0, "string").when(fits(whole), "bigint").when(fits(decimal), "double")
        .otherwise("string").alias("type"),
    )
    # One row for each column of the file.
    typed = texts.where(F.col("value").isNotNull()).join(F.broadcast(found.select("position", "type")), "position")
    as_type = F.when(F.col("type") == "bigint", whole.cast("string")).when(
        F.col("type") == "double", decimal.cast("string")).otherwise(F.col("value"))
    distinct = typed.select("position", as_type.alias("value")).distinct().groupBy("position").agg(
        F.count("*").alias("distinct_values"))
    header = table.sparkSession.createDataFrame(list(enumerate(names)), "position int, name string")
    none = lambda column: F.coalesce(column, F.lit(0)).alias(column)
    return header.join(found, "position", "left").join(distinct, "position", "left").select(
        "position", "name", F.coalesce("type", F.lit("string")).alias("type"),
        none("present"), none("missing"), none("distinct_values"))
