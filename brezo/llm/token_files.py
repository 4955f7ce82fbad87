"""Token ids stored as compressed bit planes, and read back.

The documents' ids follow each other in order of document id, cut into chunks
of fixed size.  A chunk is turned on its side: all lowest bits, then all second
bits, and so on.  High bits are mostly zero and low ones uneven, so each plane
compresses better on its own than the ids do.  Chunks lie in Parquet files,
which Spark writes and commits, beside an index of where each chunk starts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from brezo.llm.batches import limit_batches, texts_or_empty
from brezo.llm.tokens import read_tokenizer, token_ids

CHUNK_IDS = 16_384


def to_planes(ids: np.ndarray) -> list[bytes]:
    """32 compressed planes, lowest bit first, of unsigned 32-bit ids."""
    packer = zstandard.ZstdCompressor(level=3)
    places = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return [packer.compress(np.packbits(place >> bit & 1).tobytes()) for place in places for bit in range(8)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    packed = np.frombuffer(b"".join(map(zstandard.decompress, planes)), np.uint8).reshape(32, -1)
    bits = np.unpackbits(packed, axis=1, count=n_ids).reshape(4, 8, n_ids)
    places = np.zeros((4, n_ids), np.uint8)
    for bit in range(8):
        places |= bits[:, bit] << bit
    return np.ascontiguousarray(places.T).reshape(-1).view("<u4")


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode all documents into ``<folder>/chunks`` and ``<folder>/index``.

    ``end_id`` follows each document's ids.  A missing text is empty; rows with
    the same id follow each other; rows without an id come first.  An empty
    table makes empty files.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema[id_col].dataType
    arrow = pa.schema([
        ("shard", pa.int32()), ("chunk", pa.int64()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())),
        ("doc_ids", pa.list_(to_arrow_type(id_type))), ("doc_lengths", pa.list_(pa.int64())),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, shard, chunk = token_ids(tokenizer), TaskContext.get().partitionId(), 0
        waiting, doc_ids, doc_lengths = bytearray(), [], []

        def cut(n_ids: int) -> pa.RecordBatch:
            """The next chunk, with the documents that start in it."""
            nonlocal chunk, doc_ids, doc_lengths
            planes = to_planes(np.frombuffer(bytes(waiting[: 4 * n_ids]), "<u4"))
            row = [[shard], [chunk], [n_ids], [planes], [doc_ids], [doc_lengths]]
            del waiting[: 4 * n_ids]
            chunk, doc_ids, doc_lengths = chunk + 1, [], []
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, arrow)], schema=arrow)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                if len(waiting) == 4 * CHUNK_IDS:
                    yield cut(CHUNK_IDS)
                ids = ids_of(text) + end
                doc_ids.append(doc_id)
                doc_lengths.append(len(ids) // 4)
                waiting += ids
                while len(waiting) > 4 * CHUNK_IDS:
                    yield cut(CHUNK_IDS)
        if waiting:
            yield cut(len(waiting) // 4)

    limit_batches(docs.sparkSession)
    in_order = texts_or_empty(docs, id_col, text_col).repartitionByRange("doc_id")
    in_order.sortWithinPartitions("doc_id", "text").mapInArrow(
        encode,
        f"shard int, chunk long, n_ids int, planes array<binary>, doc_ids array<{id_type.simpleString()}>, "
        "doc_lengths array<long>",
    ).write.option("compression", "uncompressed").parquet(f"{folder}/chunks")

    # One row for each shard is summed up in order; there are as many as partitions.
    chunks = docs.sparkSession.read.parquet(f"{folder}/chunks").select("shard", "chunk", "n_ids")
    shards = chunks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
    before = F.sum("ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("shard_start"))
    start = F.col("shard_start") + F.col("chunk") * CHUNK_IDS
    chunks.join(shards, "shard").select("shard", "chunk", "n_ids", start.alias("start")).write.parquet(
        f"{folder}/index"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder that ``write_token_files`` made, from their stored ids.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` of the ids as little-endian 32-bit integers.
    """
    chunks = spark.read.parquet(f"{folder}/chunks")
    id_type = chunks.schema["doc_ids"].dataType.elementType
    arrow = pa.schema([("doc_id", to_arrow_type(id_type)), ("start", pa.int64()), ("n_tokens", pa.int64()),
                       ("ids_crc32", pa.int64())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A document can go on over several chunks, which follow each other."""
        doc = None  # id, start, length, ids still to come, checksum so far
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                ids, at = from_planes(row["planes"], row["n_ids"]).tobytes(), 0
                coming = iter(zip(row["doc_ids"], row["doc_lengths"]))
                while at < len(ids):
                    if doc is None:
                        doc_id, length = next(coming)
                        doc = [doc_id, row["start"] + at // 4, length, length, 0]
                    part = ids[at : at + 4 * doc[3]]
                    doc[4] = zlib.crc32(part, doc[4])
                    doc[3] -= len(part) // 4
                    at += len(part)
                    if not doc[3]:
                        done.append((*doc[:3], doc[4]))
                        doc = None
            columns = zip(*done) if done else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    limit_batches(spark)
    index = spark.read.parquet(f"{folder}/index").drop("n_ids")
    return (
        chunks.join(index, ["shard", "chunk"])
        .repartition("shard")
        .sortWithinPartitions("shard", "chunk")
        .mapInArrow(decode, f"doc_id {id_type.simpleString()}, start long, n_tokens long, ids_crc32 long")
    )
