"""Page texts, and archives with damage made for the test."""

import random
import time
import zlib

import pyarrow as pa
import pytest

from cleanroom.llm import web_archives


def test_archive_round_trip(spark, tmp_path):
    rows = [(1, "http://a/\n", "<p>é"), (2, None, "<p>é"), (3, "b", None), (4, "c", ""), (5, "d", "x" * 300_000), (None, "e", "<p>é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for least, revisits in ((0, {("1", "2"), ("3", "4"), (None, "2")}), (1, {("1", "2"), (None, "2")})):
        read = web_archives.read_archives(spark, web_archives.write_archives(pages, f"file:{tmp_path}", least)).collect()
        assert {(r.record_id, r.refers_to) for r in read if r.record_type == "revisit"} == revisits
        assert {r.record_id: bytes(r.payload).decode() for r in read if r.record_type == "response"}.items() <= {str(i): h or "" for i, _, h in rows}.items()
        assert sorted(r.payload_bytes for r in read) == sorted(len((h or "").encode()) for _, _, h in rows)
    assert web_archives.read_archives(spark, web_archives.write_archives(pages.where("false"), f"file:{tmp_path}")).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_records_after_damage_are_read(packed):
    rng = random.Random(4)

    def pack(data):
        packer = zlib.compressobj(wbits=31)
        return packer.compress(data) + packer.flush() if packed else data

    parts = [pack(web_archives.page_record(i, "u", rng.randbytes(rng.choice([2000, 5000])), None, "2020-01-01T00:00:00Z")) for i in range(120)]
    bad = set(rng.sample(range(120), 20))
    for i in bad:
        half = len(parts[i]) // 2
        parts[i] = (parts[i][:half], b"junk" * 10 + parts[i][4:], parts[i][10:])[i % 3]
    data = b"".join(parts)
    records = list(web_archives.ArchiveReader(pa.BufferReader(data)))
    assert {int(r["record_id"]) for r in records if r["record_type"] != "gap"} == set(range(120)) - bad
    places = sorted((r["start"], r["end"]) for r in records)
    assert places[0][0] == 0 and places[-1][1] == len(data)
    assert all(a[1] == b[0] for a, b in zip(places, places[1:], strict=False))
