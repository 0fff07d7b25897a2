"""Archives written and read back, on made-up pages that hold records themselves."""

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from schoolstats.llm.archives import page_of, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string, type string"


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def fake_record(rng, text):
    """Text of a page that looks like a record of its own."""
    length = rng.choice([len(text), 3, 10 ** 6])
    return f"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: {length}\r\n\r\n{text}\r\n\r\n"


@pytest.fixture(scope="module")
def small_parts(spark):
    """Files are read in parts of 4 KB, so that records lie across them."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield spark
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def expected(pages):
    largest = {}
    for page_id, _, html, *_ in pages:
        body = (html or "").encode()
        largest[body] = max(largest.get(body, page_id), page_id)
    for page_id, _, html, *_ in pages:
        body = (html or "").encode()
        revisit = largest[body] != page_id
        yield page_id, len(body), sha1(body), "revisit" if revisit else "response", largest[body] if revisit else None


def read_back(spark, path):
    records = read_archives(spark, f"{path}/records")
    return records.select(page_of(F.col("record_id")), "payload_bytes", "payload_digest", "type",
                          page_of(F.col("refers_to")))


def test_pages_survive_a_round_trip(small_parts, tmp_path):
    rng = random.Random(8)
    pages = []
    for number in range(400):
        text = "é<p>\r\n\r\n" * rng.randint(0, 30)
        inner = "".join(rng.choice([fake_record(rng, text), "WARC/1.", text]) for _ in range(rng.randint(0, 4)))
        pages.append((number, f"http://a.example/ü {number}", inner if number % 3 else text, "x", "y"))
    pages += [(-5, None, None, None, None), (1000, "a\r\nContent-Length: 1", "", "x", "y"),
              (1001, "u", "WARC/1.1\r\n" * 20_000, "x", "y"), (1001, "u", "other", "x", "y"),
              (1002, "u", "WARC/1.1\r\n" * 20_000, "x", "y")]
    write_archives(small_parts.createDataFrame(pages, SCHEMA).repartition(3), str(tmp_path))
    got = read_back(small_parts, tmp_path).collect()
    order = lambda row: tuple(str(v) for v in row)
    assert sorted(map(tuple, got), key=order) == sorted(expected(pages), key=order)
    full = read_archives(small_parts, f"{tmp_path}/records", payloads=True).where("type = 'response'")
    assert all(sha1(bytes(r.payload)) == r.payload_digest for r in full.collect())


def test_records_of_other_writers(small_parts, tmp_path):
    body = b"\xff\x00 not text WARC/1.0\r\n"
    record = (b"WARC/1.0\r\ncontent-length: %d\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:uuid:7>\r\n\r\n%s\r\n\r\n"
              % (len(body), body))
    (tmp_path / "a.warc").write_bytes(record * 40)
    (tmp_path / "b.warc").write_bytes(record + b"damaged" + record)
    (tmp_path / "c.warc").write_bytes(b"")
    rows = read_archives(small_parts, str(tmp_path), payloads=True).collect()
    assert len(rows) == 41
    assert {(r.record_id, r.type, r.refers_to, bytes(r.payload), r.payload_digest) for r in rows} == {
        ("urn:uuid:7", "resource", None, body, sha1(body))}
    assert sorted(r.at for r in rows if r.file.endswith("a.warc")) == [i * len(record) for i in range(40)]


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert read_back(spark, tmp_path).isEmpty()
