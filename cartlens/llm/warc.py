"""Write WARC archives and read them back, long records in segments.

Spark's text writer stores the archives: its line separator is the two line breaks that
end a WARC record, and text columns are written byte by byte.  So commits, retries and
every file system that Spark knows work as for any table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm import batches

END = "\r\n\r\n"
#: Longest block of one record; longer ones go on in continuation records.
SEGMENT = 32 << 10
#: Size of the chunks in which payloads are framed.
CHUNK = 8 << 10
#: Payloads from this size on are stored once.
SHARED_FROM = 100
RECORDS_PER_FILE = 2000


def _id(page: int | None, segment: int = 1) -> str:
    return f"<urn:page:{page}>" if segment == 1 else f"<urn:page:{page}:{segment}>"


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in (fields | {"Content-Length": len(block)}).items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """Chunked transfer framing of a payload."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload inside chunked transfer framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        part = body[end + 2 : end + 2 + size]
        if len(part) < size or body[end + 2 + size : end + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut short")
        parts.append(part)
        at = end + 4 + size


def records(page: int | None, url: str | None, payload: bytes, refers_to: int | None, segment: int = SEGMENT) -> list[bytes]:
    """The records of one page: a revisit without payload, or a response in one or more segments."""
    digest = "sha256:" + hashlib.sha256(payload).hexdigest()
    fields = {"WARC-Record-ID": _id(page), "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": digest}
    http = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Refers-To": _id(refers_to), "WARC-Profile": profile}
        return [_record({"WARC-Type": "revisit"} | fields, f"{http}Content-Length: {len(payload)}\r\n\r\n".encode())]
    block = f"{http}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    if len(block) <= segment:
        return [_record({"WARC-Type": "response"} | fields, block)]
    parts = [block[i : i + segment] for i in range(0, len(block), segment)]
    found = [_record({"WARC-Type": "response", "WARC-Segment-Number": 1} | fields, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        more = {"WARC-Type": "continuation", "WARC-Record-ID": _id(page, n), "WARC-Segment-Number": n}
        more["WARC-Segment-Origin-ID"] = _id(page)
        if n == len(parts):
            more["WARC-Segment-Total-Length"] = len(block)
        found.append(_record(more, part))
    return found


_PAYLOAD = "cast(coalesce(html, '') as binary)"


def first_copies(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of the payloads that an earlier page_id has as well."""
    sized = pages.where("page_id is not null").select("page_id", F.expr(f"sha2({_PAYLOAD}, 256)").alias("digest"), F.expr(f"octet_length({_PAYLOAD})").alias("n"))
    sized = batches.stored(sized.where(F.col("n") >= SHARED_FROM).drop("n"), "page-digests")
    first = sized.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = sized.join(first, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to")
    return batches.stored(copies.distinct(), "page-copies")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record per row of ``pages`` (page_id, url, html); a null html is empty.

    Of equal payloads of at least 100 bytes the smallest page_id has the response, the
    others revisit it.  Rows without a page_id always have a response of their own, and each of
    several equal rows has its own record.
    """
    copies = first_copies(pages)
    rows = pages.select("page_id", "url", "html", F.expr(f"sha2({_PAYLOAD}, 256)").alias("digest"))
    rows = rows.join(copies, ["page_id", "digest"], "left")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts:
            for part in batches.slices(batch, "html"):
                pages = zip(*(part[c].to_pylist() for c in ("page_id", "url", "html", "refers_to")))
                found = [r for i, url, html, to in pages for r in records(i, url, (html or "").encode("utf-8", "replace"), to)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["record"])

    archive = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    archive.write.option("lineSep", END).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record in an archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        size = int(fields["content-length"])
        if end + 4 + size > len(data):
            raise ValueError("a record is cut short")
        yield fields, data[end + 4 : end + 4 + size]
        at = end + 8 + size


def payload_of(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of an HTTP response; chunked framing is decoded."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}
    return fields, dechunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body


_PARSED = "record_id string, record_type string, refers_to string, digest string, origin string, segment int, total long, block binary"


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row a logical record: its id, type, refers_to, digest field and whole block.

    Continuation records are grouped with their first segment by the origin's id, put in
    order by segment number and checked: numbers without gaps and the total length stated
    by the last segment.  Records in one piece take no part in that shuffle.
    """

    def parsed(segmented: bool):
        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in parts:
                for data in batch["content"]:
                    rows = []
                    for f, block in parse(data.as_py()):
                        if ("warc-segment-number" in f) == segmented:
                            get, total = f.get, f.get("warc-segment-total-length")
                            origin, number = get("warc-segment-origin-id") or get("warc-record-id"), int(get("warc-segment-number", 0))
                            rows.append((get("warc-record-id"), get("warc-type"), get("warc-refers-to"), get("warc-payload-digest"), origin, number, total and int(total), block))
                    names = [x.split()[0] for x in _PARSED.split(", ")]
                    kinds = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.binary()]
                    columns = zip(*rows) if rows else [[]] * 8
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        return run

    files = spark.read.format("binaryFile").load(path).select("content")
    names = ["record_id", "record_type", "refers_to", "digest"]
    whole = files.mapInArrow(parsed(False), _PARSED).select(*names, "block")
    parts = F.array_sort(F.collect_list(F.struct("segment", *names, "total", "block")))
    groups = files.mapInArrow(parsed(True), _PARSED).groupBy("origin").agg(parts.alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["block"]))
    last = F.element_at("parts", -1)
    sound = (last["segment"] == F.size("parts")) & (F.octet_length("block") == last["total"])
    groups = groups.select("parts", joined.alias("block"))
    wrong = F.raise_error(F.concat(F.lit("incomplete segments of "), F.element_at("parts", 1)["record_id"]))
    first = F.element_at("parts", 1)
    block = F.when(F.coalesce(sound, F.lit(False)), F.col("block")).otherwise(wrong.cast("binary")).alias("block")
    return whole.unionByName(groups.select(*[first[n].alias(n) for n in names], block))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per page in some archives: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Digest and size of a response are taken from its payload and checked against the record's
    own digest; a revisit states those of the payload it refers to.
    """
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def make():
        number = lambda text: None if text is None or "None" in text else int(text.strip("<>").split(":")[2])

        def each(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {x.split()[0]: [] for x in schema.split(", ")}
            for row in batch.to_pylist():
                fields, payload = payload_of(row["block"])
                stated = (row["digest"] or "").removeprefix("sha256:")
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                if row["record_type"] == "revisit":
                    size, digest = int(fields["content-length"]), stated
                elif digest != stated:
                    raise ValueError(f"the payload of {row['record_id']} doesn't match its digest")
                values = (number(row["record_id"]), size, digest, row["record_type"], number(row["refers_to"]))
                for column, value in zip(out.values(), values):
                    column.append(value)
            return out

        return each

    return batches.map_slices(read_records(spark, path), make, schema, "block")
