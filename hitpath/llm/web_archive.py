"""Web archives (WARC) with an index, deduplicated payloads and coalesced range reads.

Each task appends its pages to an archive file, one compressed record after the other. The index holds
file, offset, length, URL and payload digest of every record. Readers select index rows first, then read
each file's selected records in offset order, joining neighbouring ranges into single reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitpath.llm.common import file_system, map_rows, saved, shared_folder

FILE_BYTES = 1 << 30
#: Ranges closer together than this are read at once, up to READ_BYTES.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
#: Archive bytes that one task reads, in clusters with no more cores than such tasks.
TASK_BYTES = 128 << 20


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write payload digests."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: object, digest: str) -> str:
    """A record's URI, which holds the page's id, so that a revisit's reference tells the page too."""
    return f"<urn:uuid:{uuid.uuid4()}>" if page is None else f"<urn:page:{quote(str(page), safe='')}:{digest}>"


def page_of(uri: str | None) -> str | None:
    """The page id, as text, in a record's URI; null where it has none."""
    return unquote(uri.split(":")[2]) if uri and uri.startswith("<urn:page:") else None


def record(page: object, url: str | None, payload: bytes, digest: str, refers_to: object = None) -> bytes:
    """One compressed archive record; a revisit names the record with the same payload and leaves it out."""
    revisit = refers_to is not None
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if revisit else answer + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page, digest)}",
        f"WARC-Target-URI: {'%20'.join((url or f'urn:page:{page}').split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        head += [f"WARC-Refers-To: {record_id(refers_to, digest)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Headers, payload length by the HTTP headers, and payload of an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    answer, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, int(answer.rpartition(b": ")[2]), payload


def write_archives(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = 0,
) -> DataFrame:
    """Archive every page; returns the saved index (id, url, digest, record_type, refers_to, file, offset, length).

    Of pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest id is stored
    as a response and the others as revisits of it. Null payloads count as empty; rows that repeat the smallest
    id are responses too; a null id is a revisit if any other page has the payload. Other columns are ignored.
    Files that lost or repeated task attempts wrote are not in the index.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    folder = shared_folder(pages.sparkSession, "archives")
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("body")
    ).withColumn("sha", F.unhex(F.sha1("body")))
    large = rows.where(F.octet_length("body") >= revisit_bytes)
    # saved, so that Spark knows its size and joins it without moving the pages where it is small
    shared = saved(
        large.groupBy("sha").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"),
        "shared-payloads",
    ).drop("n")
    rows = rows.join(shared, "sha", "left").select(
        "id", "url", "body", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).alias("refers_to")
    )

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        out, offset = None, 0
        for key, url, body, refers_to in rows:
            if out is None:
                path, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                store, inside = file_system(path)
                store.create_dir(inside.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(inside, compression=None)
            payload = body.encode()
            digest = digest_of(payload)
            data = record(key, url, payload, digest, refers_to)
            out.write(data)
            yield key, url, digest, "response" if refers_to is None else "revisit", refers_to, path, offset, len(data)
            offset += len(data)
            if offset >= FILE_BYTES:
                out.close()
                out = None
        if out:
            out.close()

    schema = f"id {kind}, url string, digest string, record_type string, refers_to {kind}, file string, offset long, length long"
    return saved(map_rows(rows, run, schema), "archive-index").withColumnRenamed("id", id_col)


def joined_ranges(records: list, gap: int = GAP_BYTES, most: int = READ_BYTES) -> Iterator[list]:
    """Groups of records, sorted by offset, that one read fetches."""
    group: list = []
    for r in records:
        if group and (
            r["offset"] - group[-1]["offset"] - group[-1]["length"] > gap
            or r["offset"] + r["length"] - group[0]["offset"] > most
        ):
            yield group
            group = []
        group.append(r)
    if group:
        yield group


def read_archives(index: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Read the records that the given index rows point to: id, record_type, refers_to, payload (null for revisits)
    and the length and digest of the full payload.

    All of it comes from the archives; the index only says where records lie. The digest of a stored payload is
    computed anew. An index without rows gives none.
    """
    spark = index.sparkSession
    kind = index.schema[id_col].dataType.simpleString()
    places = index.select("file", F.floor(F.col("offset") / READ_BYTES).alias("stretch"), "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    # a stated number of tasks, because Spark would size them by the index, which is far smaller than the archives
    stretches = (
        places.repartition(tasks, "file", "stretch")
        .groupBy("file", "stretch")
        .agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))
    )

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        for path, records in rows:
            store, inside = file_system(path)
            with store.open_input_file(inside) as file:
                for group in joined_ranges(records):
                    low = group[0]["offset"]
                    data = file.read_at(group[-1]["offset"] + group[-1]["length"] - low, low)
                    for r in group:
                        start = r["offset"] - low
                        headers, size, payload = parse_record(zlib.decompress(data[start : start + r["length"]], 31))
                        page, other = page_of(headers["WARC-Record-ID"]), page_of(headers.get("WARC-Refers-To"))
                        if headers["WARC-Type"] == "response":
                            yield page, "response", other, payload.decode(), len(payload), digest_of(payload)
                        else:
                            yield page, "revisit", other, None, size, headers["WARC-Payload-Digest"][5:]

    schema = "id string, record_type string, refers_to string, payload string, payload_bytes long, payload_digest string"
    found = map_rows(stretches.select("file", "records"), run, schema, batch=200)
    return found.select(
        F.col("id").cast(kind).alias(id_col),
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
        "payload",
        "payload_bytes",
        "payload_digest",
    )
