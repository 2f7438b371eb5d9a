"""Web pages as WARC archives, and one sorted index over all of them.

``write_archives`` stores each page as a WARC/1.0 record, in archives that are
sorted by URL key, capture time and page id.  Of pages with equal content, only
the one with the smallest id is stored in full; the others refer to it.
``read_captures`` reads archives back.  Each archive gives one sorted run of
captures.  ``merge_runs`` deals key ranges of all runs to tasks, and each task
merges its pieces of the runs with a loser tree.

Spark's text writer makes the files: records are UTF-8 text, and what separates
records in an archive is what the writer puts behind each one.  Files are
compressed; offsets in the index count the bytes of the unpacked archive.

Defined results: null content is an empty page.  A null URL has an empty key.
Repeated rows of a page id are stored once more each, never as their own copy.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.storage import stored
from keelson.operators.sizing import broadcast_if_small

ARCHIVE_BYTES = 16 << 20
# Shorter pages are stored in full every time.
SHARED_FROM_BYTES = 100
# Up to so many digests of repeated content (about 100 bytes each) are sent to all tasks; more are joined by a shuffle.
SHARED_PAGES_SENT = 200_000
RANGE_ROWS = 500_000
LINE = "\r\n"
CAPTURE = ("url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, archive string, offset long")


def url_key(url: Column) -> Column:
    """Host names from the top domain down, then the path: ``org,example,www)/page?a=1``."""
    plain = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://|[\r\n]", ""))
    host = F.regexp_extract(plain, r"^[^/?#]*", 0)
    path = plain.substr(F.length(host) + 1, F.length(plain))
    return F.when(plain == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), path))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write pages (page_id, url, html, captured_at) to a new folder of archives."""
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ").alias("url"), html.alias("html"),
                         url_key(F.col("url")).alias("key"), F.date_format(F.to_utc_timestamp(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
                         F.octet_length(html).cast("long").alias("size"), F.sha2(html, 256).alias("digest"))
    firsts = stored(pages.filter(F.col("size") >= SHARED_FROM_BYTES).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
              .filter("first_id < last_id").drop("last_id"))
    again = F.coalesce(F.col("first_id") < F.col("page_id"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), F.col("size").cast("string"), F.lit(LINE * 2))
    block = F.when(again, http).otherwise(F.concat(http, "html"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit(LINE))

    def record_id(number: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(number).cast("string"), F.lit("")), F.lit(">"))

    record = F.concat(F.lit(f"WARC/1.0{LINE}"), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", record_id("page_id")),
                      line("WARC-Date", F.col("date")), line("WARC-Target-URI", F.col("url")), line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
                      F.when(again, F.concat(line("WARC-Profile", "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"),
                                             line("WARC-Refers-To", record_id("first_id")))).otherwise(""),
                      line("Content-Type", "application/http;msgtype=response"), line("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)
    archives = (pages.agg(F.sum(F.col("size") + 600)).first()[0] or 0) // ARCHIVE_BYTES + 1
    (pages.join(broadcast_if_small(firsts, SHARED_PAGES_SENT), "digest", "left").repartition(archives, "page_id", "digest").sortWithinPartitions("key", "date", "page_id")
     .select(record.alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(folder))


def _captures(content: bytes, archive: str) -> Iterator[tuple]:
    """The captures of one archive, in its order."""
    offset = 0
    while offset < len(content):
        body = content.index(b"\r\n\r\n", offset) + 4
        fields = dict(re.findall(r"([\w-]+): (.*)\r\n", content[offset:body].decode()))
        end = body + int(fields["Content-Length"])
        payload = content.index(b"\r\n\r\n", body) + 4
        number = re.search(r"-?\d+", fields.get("WARC-Refers-To", ""))
        page = re.search(r"-?\d+", fields["WARC-Record-ID"])
        if fields["WARC-Type"] == "revisit":
            size, digest = int(re.search(rb"Content-Length: (\d+)", content[body:payload])[1]), fields["WARC-Payload-Digest"].removeprefix("sha256:")
        else:
            size, digest = end - payload, hashlib.sha256(memoryview(content)[payload:end]).hexdigest()
        yield (fields["WARC-Target-URI"], fields["WARC-Date"], page and int(page[0]), size, digest, fields["WARC-Type"], number and int(number[0]), archive, offset)
        offset = end + 4


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["url", *[field.split()[0] for field in CAPTURE.split(", ")][1:]]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for held in batches:
        for content, archive in zip(held.column("content"), held.column("path").to_pylist()):
            rows = list(zip(*_captures(gzip.decompress(content.as_py()), archive.rpartition("/")[2]))) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(rows, kinds)], names)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in a folder."""
    archives = spark.read.format("binaryFile").load(folder).filter("length > 0").select("path", "content")
    found = archives.mapInArrow(_read, CAPTURE.replace("url_key", "url"))
    return found.withColumn("url_key", url_key(F.col("url"))).select(*[field.split()[0] for field in CAPTURE.split(", ")])


def merged(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree.

    Each inner node keeps the run that lost there.  After the winner moves on,
    only its path to the root is played again.
    """
    count = len(runs)
    if count == 1:
        yield from runs[0]
        return
    places, last = [0] * count, (1,)
    heads = [(0, run[0]) if run else last for run in runs]
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        left, right = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (left, right) if heads[left] <= heads[right] else (right, left)
    best = winners[1]
    while heads[best] is not last:
        yield runs[best][places[best]]
        places[best] += 1
        heads[best] = (0, runs[best][places[best]]) if places[best] < len(runs[best]) else last
        node = (best + count) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs in one key range; rows come run by run, in order."""
    held = [batch for batch in batches if len(batch)]
    if not held:
        return
    table = pa.Table.from_batches(held)
    runs: dict[str, list[tuple]] = {}
    keys = (table.column(name).to_pylist() for name in ("url_key", "captured_at", "page_id", "archive"))
    for row, (key, date, page, archive) in enumerate(zip(*keys)):
        runs.setdefault(archive, []).append((key, date, -1 if page is None else page, row))
    order = pa.array([capture[3] for capture in merged(list(runs.values()))], pa.int64())
    yield from table.take(order).combine_chunks().to_batches()


def merge_runs(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, capture time and page id, over all partitions."""
    captures = stored(captures)
    ranges = captures.count() // RANGE_ROWS + 1
    return (captures.repartitionByRange(ranges, "url_key", "captured_at", "page_id").sortWithinPartitions("archive", "url_key", "captured_at", "page_id")
            .mapInArrow(_merge, CAPTURE))
