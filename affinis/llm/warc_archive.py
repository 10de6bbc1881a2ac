"""Web pages as WARC archives, written in page order and read back.

Which file a record goes to depends only on the pages: records are taken in
order of their page id, and a new file begins whenever the compressed records
so far fill another ``file_bytes``.  Headers, record ids and digests are made
anew from the page, so the same pages always give the same bytes.  Files are
written under temporary names and renamed when all are complete; the manifest,
written last, lists them, and readers follow the manifest.

Of pages with equal payloads the first is stored; the others become revisit
records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinis.llm.work import cut_lineage

FILE_BYTES = 16 << 20
#: Payloads shorter than this are always stored.
SHORTEST_REVISIT = 100
DATE = "2024-01-01T00:00:00Z"
_REVISIT_BYTES = 600
_SLICE_BYTES = 1 << 14
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")


def _record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, f'page:{page_id}')}>"


def warc_record(page_id, url: str | None, payload: bytes, refers_to=None, revisit: bool = False) -> bytes:
    """One record; a revisit has the HTTP headers of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", DATE), ("WARC-Target-URI", quote(url or f"urn:page:{page_id}", safe=":/?#[]@!$&'()*+,;=%~")),
        ("Content-Type", "application/http; msgtype=response"),
        ("WARC-Payload-Digest", f"sha256:{hashlib.sha256(payload).hexdigest()}"),
        ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}"),
        ("Page-ID", quote("" if page_id is None else str(page_id)))]
    if revisit:
        fields += [("WARC-Profile", _PROFILE), ("WARC-Refers-To", _record_id(refers_to)),
                   ("Refers-To-Page-ID", quote(str(refers_to)))]
    fields.append(("Content-Length", str(len(block))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """``record`` as a gzip member without its last byte where that is zero.

    A member ends with its size, whose highest byte is zero below 16 MiB.
    The text writer puts a zero after every value, which completes the member;
    after a larger one it is padding, which gzip allows.
    """
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    return member[:-1] if member[-1] == 0 else member


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a gzip-compressed archive."""
    view, place = memoryview(archive), 0
    while place < len(view):
        if not view[place]:  # Padding between members.
            place += 1
            continue
        # In slices, as the unpacker copies what it is given beyond the end of a member.
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if place >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(unpacker.decompress(view[place:place + _SLICE_BYTES]))
            place += _SLICE_BYTES
        place = min(place, len(view)) - len(unpacker.unused_data)
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, body[:int(fields["Content-Length"])]


def _facts(pages: DataFrame) -> DataFrame:
    @F.arrow_udf("bigint")
    def compressed(html: pa.Array) -> pa.Array:
        return pa.array([len(zlib.compress((t.as_py() or "").encode("utf-8", "replace"), 6)) for t in html], pa.int64())
    html = F.coalesce("html", F.lit(""))
    return cut_lineage(pages.select("page_id", F.sha2(html, 256).alias("digest"), F.octet_length(html).alias("bytes"),
                                    compressed(F.col("html")).alias("size")))


def _revisits(facts: DataFrame) -> DataFrame:
    """Pages whose payload an earlier page has: page_id, digest and refers_to."""
    long_ = facts.where(F.col("bytes") >= SHORTEST_REVISIT)
    first = long_.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return (long_.select("page_id", "digest").join(first.drop("n"), "digest")
            .where("refers_to is not null and not page_id <=> refers_to").distinct())


def _file_starts(facts: DataFrame, revisits: DataFrame, file_bytes: int) -> list:
    """The first page id of every file but the first one, from running sums over ranges of ids."""
    again = revisits.select("page_id", "digest", F.lit(True).alias("again"))
    sized = facts.join(again, ["page_id", "digest"], "left").select(
        "page_id", F.when(F.col("again"), _REVISIT_BYTES).otherwise(F.col("size") + _REVISIT_BYTES).alias("size"))
    by_page = sized.groupBy("page_id").agg(F.sum("size").alias("size")).where("page_id is not null")
    parts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(by_page.repartitionByRange(parts, "page_id").withColumn("range", F.spark_partition_id()))
    sums = sorted((r["range"], r["n"]) for r in ranged.groupBy("range").agg(F.sum("size").alias("n")).collect())
    if not sums:
        return []
    before, total = {}, 0
    for k, n in sums:
        before[k], total = total, total + n
    start = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("range"))
    so_far = F.sum("size").over(Window.partitionBy("range").orderBy("page_id")) - F.col("size") + start
    files = ranged.withColumn("file", F.floor(so_far / file_bytes)).groupBy("file").agg(F.min("page_id").alias("first"))
    return sorted(r["first"] for r in files.where("file > 0").collect())


def _write_members(revisits_first):
    def run(batches):
        page, refers, stored = None, {}, set()
        place = 0
        for batch in batches:
            files, members, places = [], [], []
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, refers, stored = row["page_id"], {}, set()
                if row["refers_to"] is not None:
                    refers[row["digest"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode("utf-8", "replace")
                digest = row["digest"]
                first = refers.get(digest, page if digest in stored and len(payload) >= revisits_first else None)
                stored.add(digest)
                record = warc_record(page, row["url"], payload, first, revisit=first is not None)
                files.append(row["file"])
                members.append(_member(record))
                places.append(place)
                place += 1
            yield pa.RecordBatch.from_arrays([pa.array(files, pa.int32()), pa.array(places, pa.int64()),
                                              pa.array(members, pa.binary())], ["file", "place", "member"])
    return run


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> str:
    """Write ``pages`` (page_id, url, html) as archives into the new folder ``folder``; returns the folder.

    Null html counts as empty.  Pages without an id are stored, never referred to,
    and come first.  Of rows that repeat id and payload the first is stored.
    Other columns are ignored, and an empty table gives a manifest without files.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html")
    facts = _facts(pages)
    revisits = cut_lineage(_revisits(facts))
    starts = _file_starts(facts, revisits, file_bytes)

    @F.arrow_udf("int")
    def file_of(page_id: pa.Array) -> pa.Array:
        return pa.array([0 if p is None else bisect_right(starts, p) for p in page_id.to_pylist()], pa.int32())

    rows = pages.withColumn("digest", F.sha2(F.coalesce("html", F.lit("")), 256)).unionByName(
        revisits, allowMissingColumns=True).withColumn("file", file_of("page_id"))
    dealt = (rows.repartition(len(starts) + 1, "file")
             .sortWithinPartitions("file", "page_id", F.col("refers_to").isNull(), "digest", "url"))
    members = (dealt.mapInArrow(_write_members(SHORTEST_REVISIT), "file int, place bigint, member binary")
               .sortWithinPartitions("file", "place").select("file", F.col("member").cast("string").alias("value")))
    unfinished = f"{folder}/_unfinished"
    members.write.partitionBy("file").option("lineSep", "\0").text(unfinished)
    _publish(spark, unfinished, folder)
    return folder


def _publish(spark: SparkSession, unfinished: str, folder: str) -> None:
    """Give the finished files their names, then write the manifest."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    entries = []
    for part in files.listStatus(path(unfinished)):
        if found := re.fullmatch(r"file=(\d+)", part.getPath().getName()):
            for k, file in enumerate(files.listStatus(part.getPath())):
                name = f"pages-{int(found[1]):06d}" + (f"-{k}" if k else "") + ".warc.gz"
                if not files.rename(file.getPath(), path(f"{folder}/{name}")):
                    raise OSError(f"{name} can't be put in place")
                entries.append((name, file.getLen()))
    manifest = spark.createDataFrame(sorted(entries), "name string, bytes bigint")
    manifest.coalesce(1).write.json(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in the manifest, one row each.

    Columns: page_id (text), url, record_type, payload_bytes, payload_digest,
    refers_to (text) and html (null for revisits).  A file whose size isn't that of
    the manifest, or a damaged payload, fails the read.
    """
    names = {r["name"]: r["bytes"] for r in spark.read.schema("name string, bytes bigint").json(f"{folder}/manifest").collect()}
    schema = ("page_id string, url string, record_type string, payload_bytes bigint, payload_digest string, "
              "refers_to string, html string")
    if not names:
        return spark.createDataFrame([], schema)

    def run(batches):
        for batch in batches:
            for path, length, content in zip(*(batch.column(k) for k in range(3))):
                if names[path.as_py().rsplit("/", 1)[-1]] != length.as_py():
                    raise ValueError(f"{path} isn't complete")
                rows = []
                for fields, block in read_records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    stored = fields["WARC-Type"] == "response"
                    if stored and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']} is damaged")
                    rows.append({"page_id": unquote(fields["Page-ID"]) or None, "url": fields["WARC-Target-URI"],
                                 "record_type": fields["WARC-Type"],
                                 "payload_bytes": int(http.rsplit(b"Content-Length: ", 1)[1]), "payload_digest": digest,
                                 "refers_to": unquote(fields.get("Refers-To-Page-ID", "")) or None, "html": payload.decode() if stored else None})
                    if len(rows) == 1000:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    arrow = pa.schema([(f.split()[0], pa.int64() if f.endswith("bigint") else pa.string()) for f in schema.split(", ")])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("path", "length", "content").mapInArrow(run, schema)
