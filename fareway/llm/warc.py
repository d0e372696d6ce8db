"""Web pages as WARC archives with an index, and reads of selected records by byte range.

Each task writes one archive of separately compressed records to the shared folder and
returns a row per record for the index: file, offset, length, URL and digest. Archives of
failed attempts are in no index. Reading starts from the index: the selected records are
sorted by file and offset, neighbours are fetched in one read, and each is unpacked alone.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import new_folder, stored

MIN_REVISIT_BYTES = 100
# Bytes of archives that a task reads on average.
TASK_BYTES = 1 << 25
# Records up to this far apart share a read, up to so many bytes in all.
GAP_BYTES, READ_BYTES = 1 << 16, 1 << 23
# Ids travel as text, as pandas would turn a column of longs with nulls into floating point.
INDEX = ("page_id string, url string, payload_digest string, payload_bytes long, record_type string, refers_to string, "
         "file string, offset long, length long")


def record_bytes(page_id: str | None, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One compressed WARC/1.1 record; a revisit carries headers only."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    url = "".join(c for c in url if c > " ")
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>",
        f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: text/html; charset=utf-8", f"Page-ID: {page_id}", f"Payload-Length: {len(payload)}",
        f"Content-Length: {len(body)}"]
    if revisit:
        headers += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"Refers-To-Page-ID: {refers_to}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(packed: bytes) -> tuple[dict[str, str], bytes]:
    """The headers and the body of a compressed record."""
    head, _, rest = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    return headers, rest[:int(headers["Content-Length"])]


def write_archives(pages: DataFrame) -> DataFrame:
    """Writes a record per row of ``pages`` (page_id, url, html) and returns the stored index.

    The payload is the html in UTF-8, null being empty. Of equal payloads of at least
    MIN_REVISIT_BYTES, the one with the smallest page_id is a response and the others are
    revisits of it; repeated rows of that page are responses too. No rows give an empty index.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    firsts = stored(rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "payloads")
    typed = rows.join(firsts, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))).drop("first")
    typed = typed.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    folder = new_folder(pages.sparkSession, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            index = []
            for page_id, url, payload, digest, refers_to in zip(
                    *(batch[c] for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                record = record_bytes(page_id, url, payload, digest, refers_to)
                out.write(record)
                index.append((page_id, url, digest, len(payload), "response" if refers_to is None else "revisit", refers_to,
                              f"{folder}/{name}", offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(index, columns=[c.split()[0] for c in INDEX.split(", ")])
        if out:
            out.close()

    id_type = pages.schema["page_id"].dataType
    index = typed.mapInPandas(write, INDEX).withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})
    return stored(index, "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """Reads the records of ``index``, whole or selected: its page_id, url, record_type, refers_to,
    payload_bytes and payload_digest as the archives have them, and the payload (null for revisits).
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            reads: list[list] = []  # file, start, end, rows
            for i, (file, start, length) in enumerate(zip(batch["file"], batch["offset"], batch["length"])):
                last = reads[-1] if reads else None
                if last and last[0] == file and 0 <= start - last[2] <= GAP_BYTES and start + length - last[1] <= READ_BYTES:
                    last[2] = start + length
                    last[3].append(i)
                else:
                    reads.append([file, start, start + length, [i]])
            for file, begin, end, rows in reads:
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_file(path) as archive:
                    block = archive.read_at(end - begin, begin)
                part = batch.iloc[rows]
                found = []
                for start, length in zip(part["offset"] - begin, part["length"]):
                    headers, body = parse_record(block[start:start + length])
                    response = headers["WARC-Type"] == "response"
                    found.append((headers["WARC-Type"], len(body) if response else int(headers["Payload-Length"]),
                                  hashlib.sha256(body).hexdigest() if response else headers["WARC-Payload-Digest"].removeprefix("sha256:"),
                                  headers["WARC-Target-URI"], headers.get("Refers-To-Page-ID"), body if response else None))
                read = pd.DataFrame(found, columns=["record_type", "payload_bytes", "payload_digest", "url", "refers_to", "payload"], dtype=object)
                read.insert(0, "page_id", part["page_id"].to_numpy())
                yield read

    # The index is small, whatever it points to, so its own size must not set the number of tasks.
    n_tasks = (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    places = (index.select(F.col("page_id").cast("string").alias("page_id"), "file", "offset", "length")
              .repartitionByRange(n_tasks, "file", "offset").sortWithinPartitions("file", "offset"))
    records = places.mapInPandas(fetch, "page_id string, record_type string, payload_bytes long, payload_digest string, "
                                        "url string, refers_to string, payload binary")
    return records.withColumns({c: F.col(c).cast(index.schema["page_id"].dataType) for c in ("page_id", "refers_to")})
