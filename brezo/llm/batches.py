"""Arrow batches inside tasks: the shape shared by the operators that need Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts are handed on in slices of about this many characters, which bounds
#: the arrays a task holds; one longer text makes a slice of its own.
SLICE_CHARS = 250_000

#: Rows that Spark sends to Python at once.  Spark's own 10,000 rows of whole
#: texts make buffers of tens of megabytes, which are slow to hand over.
BATCH_ROWS = 500
#: The most a table may hold to be sent to every executor.
BROADCAST_BYTES = 32_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def limit_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batches to ``BATCH_ROWS`` rows if they are larger."""
    if not 0 < int(spark.conf.get(_BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_BATCH_SETTING, str(BATCH_ROWS))


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Mark ``df`` to be broadcast if its rows add up to at most ``BROADCAST_BYTES``.

    Beyond that the join shuffles, as Spark plans it.  ``df`` should be stored,
    since it is read once more for this.
    """
    size = df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def named(df: DataFrame, **columns: str | Column) -> DataFrame:
    """Only the given columns, under the names the operator uses inside.

    Whatever else the table holds, under whatever name, cannot get in the way.
    """
    return df.select(*[(df[c] if isinstance(c, str) else c).alias(n) for n, c in columns.items()])


def texts_or_empty(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id`` and ``text``, a missing text being empty."""
    return named(df, doc_id=id_col, text=F.coalesce(df[text_col], F.lit("")))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows of about ``SLICE_CHARS`` characters of ``column``."""
    start = size = 0
    for row, length in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
        if size and size + (length or 0) > SLICE_CHARS:
            yield batch.slice(start, row - start)
            start, size = row, 0
        size += length or 0
    if batch.num_rows > start:
        yield batch.slice(start)


def map_texts(
    df: DataFrame,
    make: Callable[[], Callable[[pa.RecordBatch], dict | pa.RecordBatch]],
    schema: StructType | str,
    text_col: str = "text",
) -> DataFrame:
    """Run a function over slices of ``df``.

    ``make`` is called once in each task and returns the function, so caches
    and tokenizers are built there.  The function returns the result's columns
    as a dict of arrays, or a record batch.
    """
    limit_batches(df.sparkSession)
    target = df.sparkSession.createDataFrame([], schema).schema if isinstance(schema, str) else schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        work, arrow = make(), to_arrow_schema(target)
        for batch in batches:
            for part in slices(batch, text_col):
                out = work(part)
                if isinstance(out, dict):
                    out = pa.RecordBatch.from_arrays(
                        [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow
                    )
                yield out

    return df.mapInArrow(run, target)
