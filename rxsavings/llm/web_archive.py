"""Web archives (WARC) in a shared folder, with an index that finds a capture by its address.

Every task writes one archive, each record compressed by itself, so that a record can be read
alone.  A payload stored before is not stored again: its record is a revisit that names the
page holding it.

The index has two levels.  Captures are sorted by address with the host's parts reversed, which
keeps the pages of a domain together, and packed into compressed blocks.  A directory behind
the blocks lists the first capture of each.  A lookup searches the directory, reads and searches
one block, and then reads the record's bytes alone from its archive.

Files are written under names of their own for every attempt of a task, and only those of
finished tasks are referred to.  Folders may be any that pyarrow opens: local, HDFS or S3.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsavings.llm.tables import read, written
from rxsavings.session import work_dir

REVISIT_BYTES = 1000  # shorter payloads are always stored
BLOCK = 2000  # captures per block of the index
TASK_BYTES = 64 * 2 ** 20  # of archives that a task reads
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "key string, archive string, offset long, size long"
RECORD = ("asked string, page string, url string, record_type string, payload binary, payload_digest string, "
          "refers_to string, refers_to_url string")


def clean_address(url: Column) -> Column:
    """An address as it stands in a record: blanks and control characters as %20, null as ""."""
    return F.coalesce(F.regexp_replace(url, r"[\x00-\x20\x7F]", "%20"), F.lit(""))


def capture_key(url: Column, page: Column) -> Column:
    """`com,example,www:80)/path page`: the address sorted by domain, then the page's id."""
    pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]+)?(.*)$"
    host, port, rest = (F.regexp_extract(url, pattern, part) for part in (1, 2, 3))
    domain = F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")
    return F.concat(domain, port, F.lit(")"), rest, F.lit(" "), page)


class _Output:
    """A new file in a folder, opened when something is written."""

    def __init__(self, folder: str, ending: str):
        self.path, self.size, self.stream = f"{folder}/{uuid.uuid4().hex}{ending}", 0, None

    def write(self, data: bytes) -> int:
        """Append `data` and return the place where it starts."""
        if self.stream is None:
            files, path = fs.FileSystem.from_uri(self.path)
            files.create_dir(path.rpartition("/")[0], recursive=True)
            self.stream = files.open_output_stream(path, compression=None)
        self.stream.write(data)
        self.size += len(data)
        return self.size - len(data)

    def close(self) -> None:
        if self.stream is not None:
            self.stream.close()


class _Ranges:
    """Reads parts of files, keeping the last file open and the last part in memory."""

    def __init__(self):
        self.path, self.file, self.at, self.part = None, None, None, b""

    def read(self, path: str, offset: int, size: int) -> bytes:
        if path != self.path:
            files, place = fs.FileSystem.from_uri(path)
            self.path, self.file, self.at = path, files.open_input_file(place), None
        if self.at != (offset, size):
            self.file.seek(offset)
            self.at, self.part = (offset, size), self.file.read(size)
        return self.part

    def end(self, path: str, size: int) -> bytes:
        self.read(path, 0, 0)
        return self.read(path, self.file.size() - size, size)


def record(page: str, url: str, payload: bytes, refers_to: str | None, refers_to_url: str | None) -> bytes:
    """A compressed WARC record of a page: its payload, or the page that holds the same one."""
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>",
            "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}"}
    if refers_to is not None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>",
                 "WARC-Refers-To-Target-URI": refers_to_url}
        payload = b""
    head |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + payload + b"\r\n\r\n", 6, mtime=0)


def parsed(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the payload of a compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def _frames(rows: Iterable[tuple], columns: list[str], size: int = 1000) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while some := list(islice(rows, size)):
        yield pd.DataFrame(some, columns=columns)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) below `folder`; return the captures.

    Of pages with equal payloads of REVISIT_BYTES or more, the one with the largest page_id is
    stored and the others are revisits of it; rows that share page_id, url and payload are all stored.
    A null html is an empty payload.  Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").alias("id"), clean_address(F.col("url")).alias("url"),
                         F.coalesce("html", F.lit("")).alias("html"))
    long = F.octet_length("html") >= REVISIT_BYTES
    content = F.sha2("html", 256)
    # Only payloads that occur more than once are kept here.
    stored = written(pages.where(long).groupBy(content.alias("content"))
                     .agg(F.max(F.struct("id", "url")).alias("stored"), F.count("*").alias("n")).where("n > 1"),
                     "repeated-payloads")
    rows = (pages.withColumn("content", F.when(long, content)).join(stored, "content", "left")
            .withColumn("refers", F.when(F.struct("id", "url") != F.col("stored"), F.col("stored")))
            .select(F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page"), "url", "html",
                    F.col("refers.id").cast("string").alias("refers_to"), F.col("refers.url").alias("refers_to_url"))
            .withColumn("key", capture_key(F.col("url"), F.col("page"))))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        output = _Output(folder, ".warc.gz")
        for part in batches:
            captures = []
            for row in part.itertuples():
                data = record(row.page, row.url, row.html.encode("utf-8", "replace"), row.refers_to, row.refers_to_url)
                captures.append((row.key, output.path, output.write(data), len(data)))
            yield pd.DataFrame(captures, columns=_names(CAPTURE))
        output.close()

    return written(rows.mapInPandas(write, CAPTURE), "captures")


def build_index(captures: DataFrame, folder: str) -> list[tuple[str, str]]:
    """Write the captures as a sorted index below `folder`; return the first key and path of each file.

    A file has blocks, their directory, and the directory's size in its last eight bytes.  There are as many
    files as partitions in the sort.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        output, directory = _Output(folder, ".idx"), []
        rows = (row for part in batches for row in part.itertuples(index=False, name=None))
        while block := list(islice(rows, BLOCK)):
            data = zlib.compress(json.dumps(block).encode())
            directory.append((block[0][0], output.write(data), len(data)))
        if directory:
            data = zlib.compress(json.dumps(directory).encode())
            output.write(data + struct.pack("<q", len(data)))
            output.close()
            yield pd.DataFrame({"first": [directory[0][0]], "path": [output.path]})

    ordered = captures.repartitionByRange("key", "archive", "offset").sortWithinPartitions("key", "archive", "offset")
    return sorted(map(tuple, written(ordered.mapInPandas(write, "first string, path string"), "index-files").collect()))


class _Index:
    """Lookups in the files of an index; the last directory and block stay in memory."""

    def __init__(self, files: list[tuple[str, str]]):
        self.firsts, self.paths = [first for first, _ in files], [path for _, path in files]
        self.ranges, self.file, self.place = _Ranges(), None, None

    def _blocks(self, number: int) -> list[str]:
        """The first key of every block of a file."""
        if number != self.file:
            path = self.paths[number]
            size, = struct.unpack("<q", self.ranges.end(path, 8))
            self.directory = json.loads(zlib.decompress(self.ranges.end(path, size + 8)[:-8]))
            self.starts = [first for first, _, _ in self.directory]
            self.file, self.place = number, None
        return self.starts

    def _block(self, place: int) -> list[list]:
        if place != self.place:
            _, offset, size = self.directory[place]
            self.block = json.loads(zlib.decompress(self.ranges.read(self.paths[self.file], offset, size)))
            self.place = place
        return self.block

    def captures(self, key: str) -> Iterator[list]:
        """[key, archive, offset, size] of the key's captures; they may go on in the next block or file."""
        for number in _may_hold(self.firsts, key):
            for place in _may_hold(self._blocks(number), key):
                block = self._block(place)
                for capture in islice(block, bisect_left(block, [key]), None):
                    if capture[0] != key:
                        break
                    yield capture


def _may_hold(firsts: list[str], key: str) -> range:
    """Which of some sorted stretches, given by their first keys, may hold `key`."""
    return range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key))


def find_captures(wanted: DataFrame, index: list[tuple[str, str]], every: bool = True) -> DataFrame:
    """The captures of each row of `wanted` (asked, key): its columns with archive, offset and size.

    Keys without a capture drop; a key with several gives all of them, or the first if not `every`.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lookup = _Index(index)
        found = ((asked, *capture) for part in batches for asked, key in zip(part.asked, part.key)
                 for capture in islice(lookup.captures(key), None if every else 1))
        yield from _frames(found, ["asked", *_names(CAPTURE)])

    ordered = wanted.select("asked", "key").repartitionByRange("key", "asked").sortWithinPartitions("key", "asked")
    return ordered.mapInPandas(find, f"asked string, {CAPTURE}")


def read_records(found: DataFrame, tasks: int = 1) -> DataFrame:
    """The records at the places that `find_captures` gives, each read by itself from its archive.

    The places take little room, whatever stands there, so the number of `tasks` to read them is
    given (at least one per core is used).
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ranges = _Ranges()

        def rows() -> Iterator[tuple]:
            for part in batches:
                for row in part.itertuples():
                    fields, payload = parsed(ranges.read(row.archive, row.offset, row.size))
                    page, refers_to = (fields.get(f, "")[len("<urn:page:"):-1] for f in ("WARC-Record-ID", "WARC-Refers-To"))
                    yield (row.asked, page, fields["WARC-Target-URI"], fields["WARC-Type"], payload,
                           fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                           refers_to if fields["WARC-Type"] == "revisit" else None, fields.get("WARC-Refers-To-Target-URI"))

        yield from _frames(rows(), _names(RECORD), 100)

    places = ("archive", "offset", "asked")
    tasks = max(tasks, found.sparkSession.sparkContext.defaultParallelism)
    return found.repartitionByRange(tasks, *places).sortWithinPartitions(*places).mapInPandas(fetch, RECORD)


def archive_report(pages: DataFrame, folder: str) -> DataFrame:
    """Archive `pages` below `folder`, then read every record back by its address.

    Returns per row page_id, payload_bytes and payload_digest (SHA-1) of the whole payload,
    record_type (response or revisit), and refers_to, the page whose record holds the payload of
    a revisit.  Both are taken from the bytes read; for a revisit, from those of the page it names.
    """
    captures = write_archives(pages, folder)
    index = build_index(captures, folder)
    tasks = (captures.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES + 1
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    keys = pages.select(page.alias("asked"), capture_key(clean_address(F.col("url")), page).alias("key")).distinct()
    size, digest = F.octet_length("payload").cast("long"), F.sha1("payload")
    records = written(read_records(find_captures(keys, index), tasks).select(
        "page", "record_type", "refers_to", "refers_to_url", size.alias("payload_bytes"), digest.alias("payload_digest")),
        "records")
    again = records.where("record_type = 'revisit'").select(
        F.col("page").alias("asked"), capture_key(F.col("refers_to_url"), F.col("refers_to")).alias("key"))
    stored = read_records(find_captures(again, index, every=False), tasks).select(
        F.col("asked").alias("page"), F.lit("revisit").alias("record_type"), F.col("page").alias("refers_to"),
        size.alias("payload_bytes"), digest.alias("payload_digest"))

    def number(name: str) -> Column:
        return F.when(F.col(name) != "", F.col(name)).cast(pages.schema["page_id"].dataType)

    return (records.where("record_type = 'response'").drop("refers_to_url").unionByName(stored)
            .select(number("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    number("refers_to").alias("refers_to")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page of the folder as its archive gives it back."""
    return archive_report(read(spark, tables_dir, "pages"), work_dir(spark, "web-archive"))
