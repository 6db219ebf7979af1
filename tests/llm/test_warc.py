import hashlib
import random
from base64 import b32encode

import pytest

from quayside.llm.warc import read_chunks, read_records, write_archives


def sha1(data):
    return b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_come_back_whole_and_copies_refer_to_the_first(spark, tmp_path):
    rng = random.Random(1)
    long = "".join(rng.choices("ab é\n\r<>", k=70_000))
    # Made up for the test: pages that look like archive records, or like chunks of one.
    texts = [None, "", "x", "WARC/1.1\r\nContent-Length: 9\r\n\r\n", "\r\n\r\nWARC/1.1\r\n", "5\r\nhello\r\n0\r\n\r\n", long, "y" * 3000,
             "y" * 2000, long, "x", "", "y" * 1000]
    pages = spark.createDataFrame([(i, f"http://e.org/{i}\r\nX: 1" if i % 2 else None, t, i) for i, t in enumerate(texts)],
                                  "page_id long, url string, html string, digest int")
    folder = str(tmp_path / "warc")
    write_archives(pages, folder, chunk_bytes=1000)
    raw = [(t or "").encode() for t in texts]
    first = [raw.index(r) for r in raw]
    rows = {int(r.id): r for r in read_records(spark, folder).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for i, r in rows.items():
        assert (r.payload_bytes, r.digest, r.intact) == (len(raw[i]), sha1(raw[i]), True)
        assert (r.record_type, r.refers_to) == (("response", None) if first[i] == i else ("revisit", str(first[i])))
    chunks = {}
    for r in read_chunks(spark, folder, chunk_bytes=700).orderBy("record_id", "chunk").collect():
        chunks.setdefault(r.record_id, []).append(r)
    for i in set(first):
        own = chunks[f"<urn:record:{i}>"]
        assert [r.chunk for r in own] == list(range(len(own))) and all(len(r.data) == 700 for r in own[:-1])
        assert b"".join(r.data for r in own) == raw[i]
        done = b""
        for r in own:
            done += r.data
            assert (r.payload_bytes, r.digest, r.last) == (len(done), sha1(done), r is own[-1])


def test_short_copies_and_odd_rows(spark, tmp_path):
    pages = spark.createDataFrame([("b c", "u", b"\x00\xff\n", 1), ("a", "u", b"\x00\xff\n", 2), ("a", "u", b"\x00\xff\n", 2), (None, None, b"1234", 3),
                                   ("z", "u", b"1234", 3)], "page_id string, url string, html binary, refers_to int")
    folder = str(tmp_path / "warc")
    write_archives(pages, folder, revisit_bytes=4)
    rows = sorted((r.id or "", r.record_type, r.refers_to, r.payload_bytes) for r in read_records(spark, folder).collect())
    assert rows == [("", "revisit", "z", 4), ("a", "response", None, 3), ("a", "response", None, 3), ("b c", "response", None, 3), ("z", "response", None, 4)]
    none = str(tmp_path / "none")
    write_archives(pages.limit(0), none)
    assert read_records(spark, none).count() == 0


def test_foreign_and_damaged_archives(spark, tmp_path):
    # Made up for the test: a record without HTTP, one with a wrong digest, and one that is cut short.
    parts = ["WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 5\r\n\r\na\r\nbc\r\n\r\n",
             "WARC/1.0\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:AAAA\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n",
             "WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: 900\r\n\r\nHTTP/1.1 200 OK\r\n\r\nabcd\n"]
    for i, name in enumerate(("a.warc", "b.warc")):
        (tmp_path / name).write_bytes("".join(parts).encode() + b"x" * i)
    rows = sorted((r.record_type, r.payload_bytes, r.intact is None) for r in read_records(spark, str(tmp_path)).collect())
    assert [r[:2] for r in rows] == [("resource", 3), ("resource", 3), ("response", 5), ("response", 7), ("warcinfo", 5), ("warcinfo", 5)]
    assert {r.intact for r in read_records(spark, str(tmp_path)).where("record_type = 'resource'").collect()} == {False}
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100)
    try:
        with pytest.raises(Exception, match="maxPartitionBytes"):
            read_records(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
