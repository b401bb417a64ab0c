"""Fill objects that are written and verified in chunks."""

import zlib

import pytest
from pyspark.sql import functions as F

from bucketry.functions.payload import Payload, pattern_ok, verify_chunks
from bucketry.operators.fill import verify_fill_checksums


@pytest.mark.parametrize("size", [4, 5, 259, 260, 261, 1024, 1028, 5000])
def test_chunks_spell_the_payload(size):
    body = bytes(i % 256 for i in range(size - 4))
    want = body + zlib.crc32(body).to_bytes(4, "big")
    for chunk in (1, 256, 1000, 8 << 20):
        assert b"".join(Payload(size, chunk).chunks()) == want
    for step in (1, 3, 256, 7000):
        found = verify_chunks(want[at : at + step] for at in range(0, size, step))
        assert found == {"size": size, "stored_crc": zlib.crc32(body), "computed_crc": zlib.crc32(body), "pattern_ok": True}


def test_payload_larger_than_a_chunk_and_than_memory_allows():
    payload = Payload(3 << 30)
    assert len(payload.buffer) <= 8 << 20
    assert sum(map(len, payload.chunks())) == 3 << 30


def test_pattern_of_long_content(spark):
    good = bytes(range(256)) * 40
    rows = [(good + b"crc!", True), (good[:700] + b"crc!", True), (good[:700] + b"x" + good[701:] + b"crc!", False), (b"x" + good[1:], False)]
    frame = spark.createDataFrame(rows, "content binary, want boolean").select("want", pattern_ok(F.col("content")).alias("got"))
    assert all(r.want == r.got for r in frame.collect())
