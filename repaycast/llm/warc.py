"""Web archives (WARC) with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so that a record can be read by its place in a file. The
index lists captures by URL key (host names reversed, so that a domain's pages are neighbours). Sorted captures are
packed into compressed blocks; a small directory keeps the first key and the place of every block. A lookup searches the
directory by bisection, reads one block, and then reads only the records it needs.
"""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from urllib.parse import urlsplit

import pandas as pd
import pyarrow.dataset as pads
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repaycast.llm.common import lookup_skewed, read_corpus, stored
from repaycast.sources.store import run_dir

#: Captures per compressed block of the index.
BLOCK_LINES = 3000
CAPTURE = "key string, page_id long, file string, offset long, length long"
RECORD = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "payload string")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return b32encode(sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``https://www.Example.com:80/a?b#c`` becomes ``com,example)/a?b``."""
    url = (url or "").strip()
    try:
        parts = urlsplit(url if "//" in url else "//" + url)
        host, port = (parts.hostname or ""), parts.port
    except ValueError:
        return url.lower()
    host = re.sub(r"^www\d*\.", "", host)
    key = ",".join(reversed(host.split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return f"{key}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _record_id(page_id: int | None, digest: str) -> str:
    """Pages that share an id but not their text have records of their own."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record with its HTTP response. A revisit keeps the response's headers and leaves out its body."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n").encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]+", " ", url or ""),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if revisit:
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from one record. A revisit has no payload of its own."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "::").split(":")[2]) else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    return (number("WARC-Record-ID"), fields["WARC-Target-URI"], size, fields["WARC-Payload-Digest"][5:],
            fields["WARC-Type"], number("WARC-Refers-To"), None if revisit else payload.decode("utf-8", "replace"))


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """The storage system of a path or URI, and the path within it."""
    return pafs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` as compressed WARC files, one per task, and return a table of captures (see ``CAPTURE``).

    Of pages with equal payloads, the one with the largest ``page_id`` is kept whole and the others refer to it. Rows that
    share an id are told apart by their payloads; if these are equal too, all rows are kept whole. Null pages are empty.
    A task that runs twice writes a second file under a new name; captures name only the file of the run that counted.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    keyed = stored(pages.select("page_id", digest.alias("digest")), "warc-digests")
    first = keyed.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("weight")).where("weight > 1")
    # Only payloads that occur twice are looked up; pages themselves are not shuffled.
    repeats = stored(lookup_skewed(keyed, stored(first, "warc-kept"), "digest").where("kept <> page_id")
                     .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "kept").distinct(), "warc-revisits")
    marked = (pages.select("page_id", "url", "html", digest.alias("digest"))
              .join(repeats, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        system, inside = _open(folder)
        system.create_dir(inside, recursive=True)
        place = 0
        with system.open_output_stream(f"{inside}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, kept in zip(batch["page_id"], batch["url"], batch["html"], batch["kept"]):
                    page_id, kept = (None if pd.isna(n) else int(n) for n in (page_id, kept))
                    payload = (html or "").encode("utf-8", "replace")
                    data = gzip.compress(record_bytes(page_id, url, payload, payload_digest(payload), kept, date), 6, mtime=0)
                    out.write(data)
                    rows.append((url_key(url), page_id, name, place, len(data)))
                    place += len(data)
                yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"])

    return stored(marked.select("page_id", "url", "html", "kept").mapInPandas(write, CAPTURE), "warc-captures")


def write_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Sort captures by key into files of compressed blocks. Returns the directory: ``key``, ``last``, ``file``,
    ``offset`` and ``length`` of each block, also stored in ``folder`` in the order of its keys."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name = f"captures-{uuid.uuid4().hex}.cdx.gz"
        system, inside = _open(folder)
        system.create_dir(inside, recursive=True)
        place, waiting = 0, []
        with system.open_output_stream(f"{inside}/{name}", compression=None) as out:
            def flush(lines: list) -> tuple:
                nonlocal place
                data = gzip.compress("".join(json.dumps(line) + "\n" for line in lines).encode(), 6, mtime=0)
                out.write(data)
                place += len(data)
                return lines[0][0], lines[-1][0], name, place - len(data), len(data)

            for batch in batches:
                waiting += [[k, None if pd.isna(p) else int(p), f, int(o), int(n)] for k, p, f, o, n in
                            batch[["key", "page_id", "file", "offset", "length"]].itertuples(index=False)]
                blocks = []
                while len(waiting) >= block_lines:
                    blocks.append(flush(waiting[:block_lines]))
                    waiting = waiting[block_lines:]
                yield pd.DataFrame(blocks, columns=["key", "last", "file", "offset", "length"])
            if waiting:
                yield pd.DataFrame([flush(waiting)], columns=["key", "last", "file", "offset", "length"])

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    blocks = stored(ordered.mapInPandas(write, "key string, last string, file string, offset long, length long"), "warc-blocks")
    blocks.repartitionByRange("key").sortWithinPartitions("key").write.parquet(f"{folder}/directory")
    return captures.sparkSession.read.schema(blocks.schema).parquet(f"{folder}/directory")


def _read_part(system: pafs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with system.open_input_file(path) as source:
        return zlib.decompress(source.read_at(length, offset), 31)


def blocks_with(directory: list[tuple], key: str) -> list[tuple]:
    """The blocks that can hold a key, by bisection of the sorted rows of ``write_index``. A key may fill several."""
    start = max(0, bisect_left(directory, key, key=lambda block: block[0]) - 1)
    end = bisect_right(directory, key, key=lambda block: block[0])
    # Blocks of one key that is cut between them may begin further ahead.
    while start > 0 and directory[start - 1][1] >= key:
        start -= 1
    return [block for block in directory[start:end] if block[1] >= key]


def captures_in(lines: list[list], key: str) -> list[list]:
    """The captures of a key in the sorted lines of a block."""
    low, high = (side(lines, key, key=lambda line: line[0]) for side in (bisect_left, bisect_right))
    return lines[low:high]


def _read_block(system: pafs.FileSystem, path: str, offset: int, length: int) -> list[list]:
    return [json.loads(line) for line in _read_part(system, path, offset, length).splitlines()]


def find_captures(directory: list[tuple], folder: str, url: str) -> list[list]:
    """The captures of one URL, as fields of ``CAPTURE``. ``directory`` holds the rows of ``write_index``, sorted."""
    key = url_key(url)
    system, inside = _open(folder)
    return [capture for _, _, file, offset, length in blocks_with(directory, key)
            for capture in captures_in(_read_block(system, f"{inside}/{file}", offset, length), key)]


def read_record(folder: str, capture: list) -> tuple:
    """The record of one capture, as fields of ``RECORD``."""
    system, inside = _open(folder)
    return parse_record(_read_part(system, f"{inside}/{capture[2]}", capture[3], capture[4]))


def look_up(urls: DataFrame, folder: str) -> DataFrame:
    """The captures (see ``CAPTURE``) of all ``url``s of a table, found through the index in ``folder``.

    Each task has neighbouring keys, for which it reads a part of the directory and bisects it. Blocks are then read once
    each, by as many tasks as there are blocks, so a URL with very many captures holds up none of them.
    """
    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"wanted": batch["url"].map(url_key, na_action=None).drop_duplicates()})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, inside = _open(f"{folder}/directory")
        for batch in batches:
            wanted = batch["wanted"].tolist()
            near = (pads.field("key") <= wanted[-1]) & (pads.field("last") >= wanted[0]) if wanted else None
            table = pads.dataset(inside, format="parquet", filesystem=system).to_table(filter=near)
            part = sorted(zip(*(table[c].to_pylist() for c in ("key", "last", "file", "offset", "length"))))
            found = [(key, *block[2:]) for key in wanted for block in blocks_with(part, key)]
            yield pd.DataFrame(found, columns=["wanted", "file", "offset", "length"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, inside = _open(folder)
        place, lines = None, []
        for batch in batches:
            found = []
            for key, file, offset, length in batch[["wanted", "file", "offset", "length"]].itertuples(index=False):
                if place != (file, offset):
                    place, lines = (file, offset), _read_block(system, f"{inside}/{file}", offset, length)
                found += captures_in(lines, key)
            yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"])

    distinct = urls.select("url").mapInPandas(keys, "wanted string").distinct()
    blocks = (distinct.repartitionByRange("wanted").sortWithinPartitions("wanted")
              .mapInPandas(find, "wanted string, file string, offset long, length long"))
    return blocks.repartition("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, CAPTURE)


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of a table of captures (see ``RECORD``), each read by its place; neighbours are read in one go."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, inside = _open(folder)
        source, name = None, None
        for batch in batches:
            rows = []
            for file, offset, length in batch[["file", "offset", "length"]].itertuples(index=False):
                if file != name:
                    if source:
                        source.close()
                    source, name = system.open_input_file(f"{inside}/{file}"), file
                row = parse_record(zlib.decompress(source.read_at(length, offset), 31))
                rows.append(row if payloads else (*row[:-1], None))
            frame = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})
        if source:
            source.close()

    # Runs of about 16 MB within a file are one task's reading.
    return (captures.repartition("file", F.floor(F.col("offset") / (1 << 24))).sortWithinPartitions("file", "offset")
            .mapInPandas(read, RECORD))


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages of the corpus, index them, look every page up by its URL and read its records."""
    folder, pages = run_dir(spark, "warc"), read_corpus(spark, data_dir, "pages")
    write_index(write_archives(pages, folder), folder)
    return read_records(stored(look_up(pages, folder), "warc-found"), folder, payloads=False).drop("url", "payload")
