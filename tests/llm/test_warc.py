import gzip
import random

from pyspark.sql import functions as F

from marquee.llm import warc


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.example/{i} ü\n", f"<p>page {i % 7}</p>\r\n\r\né" * (i % 7)) for i in range(60)]
    rows += [(100, None, None), (101, "", ""), (102, "x", "own"), (102, "x", "own"), (None, "y", "own"), (None, "z", "only null")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, length int").repartition(3)
    index = warc.write_archives(pages, str(tmp_path))
    got = warc.read_records(index, str(tmp_path), gap=100, chunk=1500).collect()
    latest = {}
    for page_id, _, html in rows:
        latest[html or ""] = max((x for x in (page_id, latest.get(html or "")) if x is not None), default=None)
    expected = []
    for page_id, _, html in rows:
        first = latest[html or ""]
        data = (html or "").encode()
        whole = page_id == first
        expected.append((page_id, "response" if whole else "revisit", None if whole else first, len(data), warc.payload_digest(data), data if whole else None))
    assert sorted(((r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload else r.payload) for r in got), key=str) == sorted(expected, key=str)
    some = index.filter("page_id in (3, 40, 59)")
    assert sorted(r.page_id for r in warc.read_records(some, str(tmp_path)).collect()) == [3, 40, 59]
    file = next(tmp_path.glob("*.warc.gz"))
    assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")  # members also read as one stream


def test_reading_tasks_follow_the_bytes(spark, tmp_path):
    assert [warc.reading_tasks(total, 8) for total in (0, 1000, 600_000, 4_000_000, 10**9, 10**12)] == [1, 1, 3, 8, 8, 7451]
    noise = random.Random(1)
    pages = spark.createDataFrame([(i, "u", noise.randbytes(6000).hex()) for i in range(300)], "page_id long, url string, html string")
    records = warc.read_records(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    per_task = [r[1] for r in records.groupBy(F.spark_partition_id()).count().collect()]
    assert len(per_task) >= 4 and sum(per_task) == 300 and max(per_task) <= 150


def test_small_payloads_stay_whole(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    index = warc.write_archives(pages, str(tmp_path), same_from_bytes=3)
    assert {r.page_id: r.record_type for r in index.collect()} == {1: "response", 2: "response", 3: "revisit", 4: "response"}
    assert warc.read_records(warc.write_archives(pages.limit(0), str(tmp_path / "none")), str(tmp_path / "none")).count() == 0
