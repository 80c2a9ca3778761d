"""WARC archives of web payloads, written and read as tables of chunks.

A payload goes out as one record, or as numbered segments if it is longer than a
chunk, so no task holds more than a chunk besides the row it reads. The digest
runs along from chunk to chunk. Of long equal payloads one is stored; the other
records refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.arrays import text_bytes

#: What ends a record, and what stands between two.
RECORD_END = "\r\n\r\n"
BETWEEN = RECORD_END + "WARC/1.1\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunks(payload: memoryview, size: int) -> Iterator[memoryview]:
    """The payload in runs of at most ``size`` bytes that end between characters.

    A run also ends inside anything that would look like the border between
    records, also behind the blank line that a head ends with, so that archives
    can be split at borders.
    """
    border, at = BETWEEN.encode(), 0
    while at < len(payload) or at == 0:
        end = min(at + size, len(payload))
        while at < end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        if (found := (RECORD_END.encode() + payload[at : end + len(border)]).find(border)) >= 0:
            end = min(end, at + found + 1)
        yield payload[at:end]
        if end == len(payload):
            return
        at = end


def record(kind: str, fields: dict[str, object], block: bytes) -> str:
    head = {"WARC-Type": kind} | fields | {"Content-Length": len(block)}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None) + "\r\n" + block.decode()


def page_uri(value: object) -> str:
    return f"<urn:page:{quote(str(value), safe='')}>"


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  least_revisit: int = 1000, chunk_bytes: int = 1 << 20) -> None:
    """Write every row's text as a WARC record, in compressed files below ``path``, a new folder.

    Of equal payloads of at least ``least_revisit`` bytes, the row with the
    largest id is a response and the others are revisits that refer to it; all
    else is a response. Null payloads are empty, null ids are less than others.
    Payloads over ``chunk_bytes`` (4 at least) become segments as the standard has them.
    """
    payload = F.coalesce(payload_col, F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                        F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    owners = rows.where(F.col("bytes") >= least_revisit).groupBy("digest", "bytes").agg(F.max("id").alias("owner"))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = (rows.join(owners, ["digest", "bytes"], "left").withColumn("date", date)
            .withColumn("row", F.monotonically_increasing_id())
            .withColumn("revisit", F.coalesce(F.col("owner") != F.col("id"), F.col("owner").isNotNull())))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, held = [], 0
        for batch in batches:
            data, bounds = text_bytes(batch.column("payload"))
            for k, row in enumerate(batch.drop_columns(["payload"]).to_pylist()):
                fields = {"WARC-Record-ID": page_uri("" if row["id"] is None else row["id"]), "WARC-Date": row["date"],
                          "WARC-Target-URI": None if row["url"] is None else quote(row["url"], safe=":/?#[]@!$&'()*+,;=%~"),
                          "Record-Row": row["row"]}
                digest = "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode()
                http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
                first = {"Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest}
                if row["revisit"]:
                    out.append(record("revisit", fields | first | {"WARC-Profile": PROFILE, "WARC-Refers-To": page_uri(row["owner"])}, http))
                    continue
                running, start, stop = hashlib.sha1(), int(bounds[k]), int(bounds[k + 1])
                for n, chunk in enumerate(chunks(memoryview(data)[start:stop], chunk_bytes), 1):
                    running.update(chunk)
                    start += len(chunk)
                    segment = {"WARC-Segment-Number": n} if n > 1 or start < stop else {}
                    if n > 1 and start == stop:
                        segment["WARC-Segment-Total-Length"] = row["bytes"] + len(http)
                    segment["Running-Digest"] = "sha1:" + running.hexdigest()
                    out.append(record("response", fields | first | segment, http + chunk) if n == 1 else
                               record("continuation", fields | {"WARC-Segment-Origin-ID": fields["WARC-Record-ID"]} | segment, bytes(chunk)))
                    held += len(chunk)
                    if held > 4 << 20:
                        yield pa.record_batch({"value": pa.array(out, pa.string())})
                        out, held = [], 0
        yield pa.record_batch({"value": pa.array(out, pa.string())})

    rows.mapInArrow(records, "value string").write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives below ``path`` as rows of record (its page), row, chunk (from 1), last, kind,
    refers_to, digest (hex, of the whole payload), bytes (of the whole payload), running (digest up
    to here) and data. Later chunks of a record have no digest, bytes or refers_to.
    """
    schema = "record string, row bigint, chunk int, last boolean, kind string, refers_to string, digest string, bytes bigint, running string, data binary"

    def page(uri: str | None) -> str | None:
        return None if uri is None else unquote(uri.removeprefix("<urn:page:").removesuffix(">"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            out = []
            for value in batch.column(0).to_pylist():
                head, _, block = value.removeprefix(b"WARC/1.1\r\n").partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
                data, chunk, size, digest = block[: int(fields["Content-Length"])], int(fields.get("WARC-Segment-Number", 1)), None, None
                if chunk == 1:
                    http, _, data = data.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b": ")[2])
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                out.append((page(fields["WARC-Record-ID"]), int(fields["Record-Row"]), chunk,
                            "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields, fields["WARC-Type"],
                            page(fields.get("WARC-Refers-To")), digest, size, fields.get("Running-Digest", "").removeprefix("sha1:"), data))
            kinds = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], kind) for k, kind in enumerate(kinds)], names=names)

    return spark.read.option("lineSep", BETWEEN).text(path).select(F.col("value").cast("binary")).mapInArrow(parse, schema)


def check_payloads(chunk_table: DataFrame) -> DataFrame:
    """One row for each record: record, kind, refers_to, digest, bytes and intact.

    ``intact`` says that the stored chunks, hashed one after another, give the
    digest and length in the record's head. Revisits store none and are intact.
    Only chunks of segmented records move between tasks with their data.
    """
    whole = (F.col("chunk") == 1) & F.col("last")
    rows = (chunk_table
            .withColumn("found", F.when(whole, F.sha1("data"))).withColumn("found_bytes", F.octet_length("data").cast("bigint"))
            .withColumn("data", F.when(~whole, F.col("data"))))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, running, size = None, hashlib.sha1(), 0
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                if row["chunk"] == 1:
                    head, running, size = row, hashlib.sha1(), 0
                running.update(row["data"] or b"")
                size += row["found_bytes"]
                if row["last"]:
                    found = (row["found"] or running.hexdigest(), size)
                    out.append({k: head[k] for k in ("record", "kind", "refers_to", "digest", "bytes")}
                               | {"intact": head["kind"] == "revisit" or found == (head["digest"], head["bytes"])})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema([("record", pa.string()), ("kind", pa.string()), ("refers_to", pa.string()), ("digest", pa.string()), ("bytes", pa.int64()), ("intact", pa.bool_())]))

    return (rows.select("record", "row", "chunk", "last", "kind", "refers_to", "digest", "bytes", "found", "found_bytes", "data")
            .repartition("row").sortWithinPartitions("row", "chunk")
            .mapInArrow(fold, "record string, kind string, refers_to string, digest string, bytes bigint, intact boolean"))
