"""Readers with declared schemas: no inference pass over large inputs."""

from __future__ import annotations

from urllib.parse import quote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_json_tree(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    exclude_dirs: tuple[str, ...] = ("reports",),
) -> DataFrame:
    """Every JSON object below ``root`` (any depth) in the declared schema.

    Fields are matched by name; missing fields are null and unknown ones are
    dropped.  Files under folders named in ``exclude_dirs`` (report outputs
    stored beside the raw events) are skipped using the file path, which
    Spark exposes per row without a second listing.
    """
    df = (
        spark.read.schema(schema)
        .option("recursiveFileLookup", "true")
        .option("mode", "PERMISSIVE")
        .json(root)
    )
    # Only folders below the root count, not those the lake itself lies in.
    above = quote(urlsplit(root).path.rstrip("/"))
    path = F.col("_metadata.file_path")
    path = F.substring(path, F.locate(above, path) + len(above), F.length(path))
    keep = F.lit(True)
    for d in exclude_dirs:
        keep = keep & ~path.contains(f"/{d}/")
    return df.where(keep).select(*[f.name for f in schema.fields])


def scan_json_day(spark: SparkSession, root: str, day: str, schema: T.StructType) -> DataFrame:
    """One arrival day of a lake written as ``ingest_date=<day>`` folders.

    The partition filter prunes every other day's folder at planning time.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("ingest_date", T.DateType())])
    return (
        spark.read.schema(full).json(root)
        .where(F.col("ingest_date") == F.lit(day).cast("date"))
    )


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             sep: str = ",") -> DataFrame:
    """CSV with a header; declared schema when given, else one inference pass."""
    reader = spark.read.option("header", "true").option("sep", sep)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", "true").csv(path)


def scan_csv_texts(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """CSV with a header, every column as the text it holds.

    Quoted values may hold separators, doubled quotes, line breaks and outer spaces.
    """
    return spark.read.csv(path, sep=sep, header=True, multiLine=True, quote='"', escape='"')


def scan_delimited_lines(lines: DataFrame, sep: str, names: list[str],
                         col: str = "line") -> DataFrame:
    """Split headerless text lines into named text columns (quotes are plain
    characters).  Missing trailing fields are null."""
    parts = F.split(F.col(col), sep, -1)
    return lines.select(
        *[c for c in lines.columns if c != col],
        *[F.get(parts, i).alias(n) for i, n in enumerate(names)],
    )


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Each file below ``path`` as one ``(file_name, text)`` row."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("text")
    )
