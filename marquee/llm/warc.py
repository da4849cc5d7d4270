"""Write web pages to WARC archives and read chosen records back by byte range.

The index comes first: for every record it has the file, offset, length, URL and
payload digest.  Readers select from the index, and neighbouring records are
fetched in one sorted read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.skew import join_lookup
from marquee.llm.storage import materialized

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
_PRINTABLE = "!#$%&'()*+,-./:;=?@[]_~"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> tuple[str, bytes]:
    """Digest and text of one record; a revisit has the page's HTTP head but not its payload."""
    digest = payload_digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if is_revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_PRINTABLE)}")
    if is_revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return digest, "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, same_from_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page to gzipped archives in ``folder``; returns their index.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty payload); other
    columns are ignored.  Of pages with equal payloads of ``same_from_bytes`` or
    more, the one with the largest id is written whole and the others refer to
    it; rows with that same id are all written whole, and null ids count as
    smallest.  ``folder`` must be shared by all executors.  Each attempt of a
    task writes a file of its own, and the index names only those that
    succeeded.
    """
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("same", F.sha1("payload"))
    latest = payloads.groupBy("same").agg(F.max("page_id").alias("latest"), F.count("*").alias("times"))
    rows = join_lookup(payloads, latest, "same", "times", pages.count()).select("page_id", "url", "payload", F.when(
        (F.length("payload") >= same_from_bytes) & F.col("latest").isNotNull() & ~F.col("latest").eqNullSafe(F.col("page_id")), F.col("latest")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}.warc.gz"
        store.create_dir(path, recursive=True)
        offset = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, payload, refers_to in zip(*(batch.column(k).to_pylist() for k in ("page_id", "url", "payload", "refers_to"))):
                    digest, text = record(page_id, url, payload, refers_to, refers_to is not None, date)
                    member = gzip.compress(text, 3, mtime=0)
                    out.write(member)
                    index.append((page_id, url, digest, "response" if refers_to is None else "revisit", name, offset, len(member)))
                    offset += len(member)
                kinds = [pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(zip(*index), kinds)] if index else [pa.array([], k) for k in kinds],
                                                 [c.split()[0] for c in INDEX.split(", ")])
    return materialized(rows.mapInArrow(write, INDEX), "archive-index")


def parse_record(text: bytes) -> tuple:
    """The values of ``RECORD`` of one record; a response's digest is that of the payload read."""
    head, _, block = text.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda urn: None if urn is None or urn.endswith(":None>") else int(urn[len("<urn:page:") : -1])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "revisit":
        payload = None
    elif len(payload) != size or payload_digest(payload) != stated:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], number(fields.get("WARC-Refers-To")), size, stated, payload


def reading_tasks(total: int, cores: int, least: int = 262_144, most: int = 134_217_728) -> int:
    """Number of tasks that read ``total`` bytes: one per core, unless that gives them under ``least`` or over ``most`` bytes each."""
    return max(1, -(-total // max(least, min(most, -(-total // cores)))))


def read_records(index: DataFrame, folder: str, payloads: bool = True, gap: int = 65_536, chunk: int = 8_000_000) -> DataFrame:
    """Read the records that ``index`` selects from the archives in ``folder``.

    Records are grouped by file and at most ``chunk`` bytes of it; inside a group they
    are read in order, and those at most ``gap`` bytes apart in one go.  The bytes to
    read, not the size of the index, decide how many tasks share the groups.  Without
    ``payloads`` that column is null.  URLs come back with unsafe characters
    escaped.
    """
    total = index.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = reading_tasks(total, index.sparkSession.sparkContext.defaultParallelism)
    chunk = max(1, min(chunk, total // tasks))
    place = F.struct("offset", "length")
    ranges = index.groupBy("file", F.floor(F.col("offset") / chunk).alias("chunk")).agg(F.sort_array(F.collect_list(place)).alias("records"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = FileSystem.from_uri(folder)
        for batch in batches:
            for file, records in zip(batch.column("file").to_pylist(), batch.column("records").to_pylist()):
                places = [(r["offset"], r["length"]) for r in records]
                rows = []
                with store.open_input_file(f"{path}/{file}") as source:
                    first = 0
                    for k in range(1, len(places) + 1):
                        if k == len(places) or places[k][0] - sum(places[k - 1]) > gap:
                            low = places[first][0]
                            data = source.read_at(sum(places[k - 1]) - low, low)
                            rows += [parse_record(gzip.decompress(data[at - low : at - low + size])) for at, size in places[first:k]]
                            first = k
                kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
                columns = list(zip(*rows))
                if not payloads:
                    columns[-1] = [None] * len(rows)
                yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)], [c.split()[0] for c in RECORD.split(", ")])
    return ranges.select("file", "records").repartition(tasks).mapInArrow(read, RECORD)
