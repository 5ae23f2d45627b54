"""Writing web pages as WARC archives, cutting archives into records that can be read alone, and reading them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.session import work_dir

#: Compression of archives; the fastest, as pages are compressed twice.
LEVEL = 1
COPIED_AT_ONCE = 1 << 20
RESPONSE_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Written for every record; a library's own field names are allowed by the format.
LENGTH_FIELD = "X-Payload-Length"
#: Begins the names of records whose pages have no id.
NO_NUMBER = "none"
#: Bytes of payload that a task hands on at once.
READ_AT_ONCE = 1 << 25
INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string"


def opened(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder or file that driver and executors share."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def put_in_place(fs: pafs.FileSystem, path: str, write) -> None:
    """Lets `write` fill a file under a name of this attempt, and renames it; a repeated task replaces the same file."""
    context = TaskContext.get()
    part = f"{path}.{context.taskAttemptId() if context else 0}"
    with fs.open_output_stream(part, compression=None) as out:
        write(out)
    fs.move(part, path)


def record(page_id: int | str, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that refers to the response with the same one."""
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{digest}"), (LENGTH_FIELD, str(size))]
    if url:
        fields.append(("WARC-Target-URI", "".join(c if c > " " else f"%{ord(c):02X}" for c in url)))
    if refers_to is not None:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    block = RESPONSE_HEAD + (payload or b"") if refers_to is None else RESPONSE_HEAD
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    return head.encode("utf-8") + block + b"\r\n\r\n"


def read_head(stream) -> tuple[bytes, dict[str, str]] | None:
    """The next record's head as it stands and its fields in lower case; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"no WARC record begins with {line[:40]!r}")
    head, fields = [line], {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        head.append(line)
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return b"".join(head) + b"\r\n", fields


def split_into_members(source, target) -> Iterator[tuple[int, int, str, str]]:
    """Inflates an archive once and writes each record as a gzip member: yields offset, length, id and type."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=source, mode="rb"), COPIED_AT_ONCE)
    offset = 0
    while (found := read_head(stream)) is not None:
        head, fields = found
        squeeze = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
        length = target.write(squeeze.compress(head)) or 0
        left = int(fields["content-length"])
        while left:
            piece = stream.read(min(left, COPIED_AT_ONCE))
            if not piece:
                raise ValueError(f"the archive ends inside record {fields.get('warc-record-id')}")
            left -= len(piece)
            length += target.write(squeeze.compress(piece)) or 0
        length += target.write(squeeze.compress(b"\r\n\r\n") + squeeze.flush())
        yield offset, length, fields.get("warc-record-id", ""), fields.get("warc-type", "")
        offset += length


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes one gzip stream of records per partition into `folder`, and returns the archives: (archive, records).

    Takes page_id, url, payload, size, digest and refers_to. The result is checkpointed, so archives are written once.
    """
    def write(batches):
        def fill(out):
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=LEVEL, mtime=0, filename="") as stream:
                for batch in batches:
                    for row in batch.itertuples(index=False):
                        refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                        stream.write(record(row.page_id, row.url, row.payload, row.size, row.digest, refers_to))
                        written.append(row.page_id)

        written: list[int] = []
        name = f"{folder}/whole-{TaskContext.get().partitionId():06d}.warc.gz"
        fs, path = opened(name)
        fs.create_dir(path.rpartition("/")[0], recursive=True)
        put_in_place(fs, path, fill)
        yield pd.DataFrame({"archive": [name], "records": [len(written)]})

    name = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit(f"{NO_NUMBER}-"), F.monotonically_increasing_id()))
    columns = pages.select(name.alias("page_id"), "url", "payload", F.col("size").alias("size"), "digest",
                           F.col("refers_to").cast("string").alias("refers_to"))
    return columns.mapInPandas(write, "archive string, records long").checkpoint()


def normalize_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrites archives so that every record is a gzip member of its own; returns where each record lies.

    Takes a column `archive`. Next to each new archive lies its index, a line per record: offset, length, id and type,
    separated by tabs. Archives that already consist of members may be given too. Each archive is read as a stream.
    """
    def normalize(batches):
        for batch in batches:
            for archive in batch.archive:
                name = f"{folder}/{archive.rpartition('/')[2].replace('whole-', 'records-')}"
                fs, path = opened(name)
                fs.create_dir(path.rpartition("/")[0], recursive=True)
                index: list[tuple] = []

                def fill(out, archive=archive, index=index):
                    source_fs, source_path = opened(archive)
                    with source_fs.open_input_stream(source_path, compression=None, buffer_size=COPIED_AT_ONCE) as source:
                        index.extend(split_into_members(source, out))

                put_in_place(fs, path, fill)
                lines = "".join("\t".join(map(str, entry)) + "\n" for entry in index).encode("utf-8")
                put_in_place(fs, f"{path}.idx", lambda out, lines=lines: out.write(lines))
                yield pd.DataFrame([(name, *entry) for entry in index],
                                   columns=["archive", "offset", "length", "record_id", "record_type"])

    return archives.select("archive").mapInPandas(normalize, INDEX_SCHEMA).checkpoint()


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def page_number(record_id: str | None) -> int | None:
    number = record_id.strip("<>").rpartition(":")[2] if record_id else NO_NUMBER
    return None if number.startswith(NO_NUMBER) else int(number)


def read_records(index: DataFrame) -> DataFrame:
    """Reads records by their places: (page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to).

    The payload of a response is measured and hashed as read; a revisit has none, and states those of its response.
    """
    def frame(out: list[tuple]) -> pd.DataFrame:
        names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        found = pd.DataFrame(out, columns=names, dtype=object)
        return found.astype({"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    def read(batches):
        for batch in batches:
            out, held = [], 0
            for archive, places in batch.groupby("archive", sort=False):
                fs, path = opened(archive)
                with fs.open_input_file(path) as source:
                    for offset, length in zip(places.offset, places.length):
                        source.seek(offset)
                        stream = io.BytesIO(zlib.decompress(source.read(length), 31))
                        _, fields = read_head(stream)
                        payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")[2]
                        revisit = fields["warc-type"] == "revisit"
                        out.append((page_number(fields["warc-record-id"]), fields.get("warc-target-uri"),
                                    None if revisit else payload,
                                    int(fields[LENGTH_FIELD.lower()]) if revisit else len(payload),
                                    fields["warc-payload-digest"].partition(":")[2] if revisit else sha1_base32(payload),
                                    fields["warc-type"], page_number(fields.get("warc-refers-to"))))
                        held += len(payload)
                        if held >= READ_AT_ONCE:
                            yield frame(out)
                            out, held = [], 0
            yield frame(out)

    return index.mapInPandas(read, "page_id long, url string, payload binary, payload_bytes long, "
                                   "payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str | None = None, least_bytes: int = 0) -> DataFrame:
    """Archives pages (page_id, url, html) and returns the index of the records, which `read_records` takes.

    Of pages with the same payload of at least `least_bytes`, the one with the largest page_id is written in full, and
    the others refer to it. A null html is an empty payload, a null url is left out, and white space in a url is
    percent-encoded. Page ids are taken to be unique; a page without one is written in full, unless another
    page stands for it, and read back without one. Other columns are ignored. An empty table gives
    no records. `folder` has to be shared by all machines; the default is a new one in the session's shared folder.
    """
    folder = folder or work_dir(pages.sparkSession, "warc")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    source = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("size"),
                          F.sha1(payload).alias("sha1"))
    kept = (source.where(F.col("size") >= least_bytes).groupBy("sha1")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").select("sha1", "kept"))
    refers_to = F.when((F.col("size") >= least_bytes) & (F.col("kept") != F.col("page_id")), F.col("kept"))

    @F.pandas_udf("string")
    def base32(digests: pd.Series) -> pd.Series:
        return digests.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode("ascii"))

    records = source.join(kept, "sha1", "left").select(
        "page_id", "url", F.when(refers_to.isNull(), F.col("payload")).alias("payload"), "size",
        base32("sha1").alias("digest"), refers_to.alias("refers_to"))
    return normalize_archives(write_archives(records, f"{folder}/whole"), f"{folder}/records")
