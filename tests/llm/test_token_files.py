import os
import zlib

import numpy as np
import zstandard
from tokenizers import Tokenizer

from brezo.llm import token_files


def test_planes_round_trip():
    for ids in ([], [0], [1, 2**32 - 1, 7], range(1000)):
        ids = np.array(list(ids), dtype="<u4")
        assert (token_files.from_planes(token_files.to_planes(ids), len(ids)) == ids).all()


def test_each_plane_holds_one_bit_of_all_ids():
    ids = np.array([0, 1, 2**32 - 1, 49_151, 256, 7, 2**31, 5, 12_345], dtype="<u4")
    planes = token_files.to_planes(ids)
    assert len(planes) == 32
    for bit, plane in enumerate(planes):
        expected = "".join(str(int(i) >> bit & 1) for i in ids).ljust(16, "0")
        assert "".join(f"{b:08b}" for b in zstandard.decompress(plane)) == expected


def test_files_give_back_every_document(spark, tokenizer_dir, scratch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["long text " * 20_000, None, "", "Same TEXT", "Same TEXT", *[f"row {i} " * (i % 50) for i in range(300)]]
    rows = [(7 * i % 305, t, b"x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, shard binary").repartition(7)
    token_files.write_token_files(docs, path, f"{scratch}/tokens")
    found = sorted(token_files.read_token_files(spark, f"{scratch}/tokens").collect(), key=lambda r: r.start)
    expected, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    index = spark.read.parquet(f"{scratch}/tokens/index").orderBy("start").collect()
    assert index[0].start == 0 and sum(r.n_ids for r in index) == start

    token_files.write_token_files(docs.limit(0), path, f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
