r"""Web archives and their merged capture index.

Pages are written as WARC records, compressed one by one, in one archive file
per task. Of captures with equal payloads of some length only one carries the
payload; the others are revisit records that refer to it. The archives are
then read back to build the index: each indexing task sorts its captures by
URL key and time into a run and cuts the run at common key ranges, and each
range's pieces are merged by a loser tree. Ranges follow each other, so the
result is one global capture history, although no task ever holds more than
one range. A URL with very many captures is spread over several ranges by time.

Null payloads are empty; a null URL has an empty key and sorts first.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxreach.llm.groups import whole_groups

LEAST_REVISIT_BYTES = 1000
SAMPLED_KEYS = 20_000
READ_BYTES = 1 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_ID = 1 << 64

CAPTURE = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("archive", pa.string()),
        ("offset", pa.int64()),
    ]
)


def url_key(url: str) -> str:
    """A key that sorts URLs by domain: reversed host, then path and query; no scheme or fragment."""
    try:
        parts = urlsplit(url.strip())
        host = (parts.hostname or "") + (f":{parts.port}" if parts.port not in (None, 80, 443) else "")
    except ValueError:
        return url
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return ",".join(reversed(host.split("."))) + ")" + rest


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_NO_ID if page_id is None else page_id % _NO_ID)}>"


def _page_id(record_id: str | None) -> int | None:
    number = _NO_ID if record_id is None else uuid.UUID(record_id.strip("<>")).int
    return None if number >= _NO_ID else number - _NO_ID * (number >= _NO_ID // 2)


def warc_record(url: str, at: datetime, page_id: int | None, payload: bytes, original: int | None) -> bytes:
    """One capture; ``original`` is the page that holds the payload of a revisit, else None."""
    body = b"" if original is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if original is None else 'revisit'}",
        f"WARC-Record-ID: {_record_id(page_id)}",
        f"WARC-Date: {at.astimezone(UTC).strftime('%Y-%m-%dT%H:%M:%SZ')}",
        f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([f"WARC-Refers-To: {_record_id(original)}", f"WARC-Profile: {_PROFILE}"] if original is not None else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(body)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http.encode() + body + b"\r\n\r\n"


def _compress(record: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def _records(stream) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each compressed record of an archive."""
    offset, pending, parts, unpacker = 0, b"", [], zlib.decompressobj(31)
    used = 0
    while chunk := pending or stream.read(READ_BYTES):
        parts.append(unpacker.decompress(chunk))
        pending = unpacker.unused_data
        used += len(chunk) - len(pending)
        if unpacker.eof:
            yield offset, b"".join(parts)
            offset, used, parts, unpacker = offset + used, 0, [], zlib.decompressobj(31)


def parse_record(record: bytes) -> dict:
    """What the index keeps of a record; the digest is checked against the payload if there is one."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).digest()) != (length, digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "url_key": url_key(fields["WARC-Target-URI"]),
        "captured_at": fields["WARC-Date"],
        "page_id": _page_id(fields["WARC-Record-ID"]),
        "payload_bytes": length,
        "payload_digest": digest.hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": _page_id(fields.get("WARC-Refers-To")),
    }


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id, url, captured_at, html`` as WARC files; returns their names as ``archive``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes,
    the one with the largest id is written in full. A task that runs again
    writes a new file, and only files named in the result belong to it.
    ``folder`` must be storage that all executors reach.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digested = pages.select("page_id", "url", "captured_at", payload.alias("payload")).withColumn(
        "digest", F.when(F.octet_length("payload") >= LEAST_REVISIT_BYTES, F.sha1("payload"))
    )
    originals = (
        digested.where("digest is not null")
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("times"))
        .where("times > 1")
        .drop("times")
    )
    known = digested.join(originals, "digest", "left").drop("digest")
    revisits = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        name, out = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            out = out or files.open_output_stream(f"{root}/{name}", compression=None)
            for row in batch.to_pylist():
                at = row["captured_at"] or datetime(1970, 1, 1, tzinfo=UTC)
                out.write(_compress(warc_record(row["url"] or "", at, row["page_id"], row["payload"], row["original"])))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [name]})

    return known.withColumn("original", revisits).mapInArrow(write, "archive string")


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree; yields (run, place) in order, ties by run.

    Inner nodes hold the loser of the match played there, so each step
    replays one path of matches, one comparison a level.
    """
    count = len(runs)
    places = [0] * count

    def before(a: int, b: int) -> bool:
        if a < 0 or b < 0:
            return a < 0
        if places[a] >= len(runs[a]) or places[b] >= len(runs[b]):
            return places[a] < len(runs[a])
        return (runs[a][places[a]], a) < (runs[b][places[b]], b)

    losers = [-1] * max(count, 1)

    def play(run: int) -> None:
        node, winner = (run + count) // 2, run
        while node:
            if before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner

    for run in reversed(range(count)):
        play(run)
    while count and places[losers[0]] < len(runs[losers[0]]):
        run = losers[0]
        yield run, places[run]
        places[run] += 1
        play(run)


def index_archives(archives: DataFrame, folder: str, bounds: list[tuple[str, str, int]]) -> DataFrame:
    """Read archives back and merge their captures into one ordered index.

    ``bounds`` are (URL key, time, page id) where one key range ends and the
    next begins. Returns the columns of ``CAPTURE`` with ``key_range`` and
    ``place``, whose order is the order of URL keys and, for each, of time.
    """

    def order(capture: dict) -> tuple[str, str, int]:
        return capture["url_key"], capture["captured_at"], capture["page_id"] or 0

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _file_system(folder)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                with files.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    run = [parse_record(r) | {"archive": name, "offset": at} for at, r in _records(stream)]
                run.sort(key=order)
                keys = [order(capture) for capture in run]
                cuts = [0, *(bisect_left(keys, bound) for bound in bounds), len(run)]
                pieces = [(i, run[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_pydict(
                    {
                        "key_range": pa.array([i for i, _ in pieces], pa.int32()),
                        "run": pa.array([name] * len(pieces), pa.string()),
                        "captures": pa.array([_pack(piece) for _, piece in pieces], pa.binary()),
                    }
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, first, _ in whole_groups(batches, ["key_range"], 1):
            for begin, end in zip(first[:-1], first[1:]):
                runs = [pa.ipc.open_stream(c.as_py()).read_all() for c in table["captures"][begin:end]]
                keys = [
                    [(k, t, p or 0) for k, t, p in zip(*(r[c].to_pylist() for c in CAPTURE.names[:3]))] for r in runs
                ]
                starts = [0]
                for run in runs:
                    starts.append(starts[-1] + run.num_rows)
                merged = pa.concat_tables(runs).take(pa.array([starts[r] + p for r, p in merge_runs(keys)]))
                place = pa.array(range(merged.num_rows), pa.int64())
                key_range = pa.repeat(table["key_range"][int(begin)], merged.num_rows)
                merged = merged.add_column(0, "place", place).add_column(0, "key_range", key_range)
                yield from merged.combine_chunks().to_batches()

    # A given number of tasks: names are so small that they would otherwise be put into one.
    pieces = archives.repartition(max(1, archives.count())).mapInArrow(sort_runs, "key_range int, run string, captures binary")
    return (
        pieces.repartition("key_range")
        .sortWithinPartitions("key_range", "run")
        .mapInArrow(
            merge,
            "key_range int, place long, url_key string, captured_at string, page_id long, payload_bytes long,"
            " payload_digest string, record_type string, refers_to long, archive string, offset long",
        )
    )


def _pack(captures: list[dict]) -> bytes:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_pylist(captures, CAPTURE)
    with pa.ipc.new_stream(sink, CAPTURE) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def range_bounds(pages: DataFrame, ranges: int) -> list[tuple[str, str, int]]:
    """Keys that cut the captures into nearly equal ranges, from a hash sample of about ``SAMPLED_KEYS``."""
    every = max(1, pages.count() // SAMPLED_KEYS)
    keys = ["url", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "page_id"]
    sample = pages.select(*keys).where(F.pmod(F.xxhash64("page_id", "url"), F.lit(every)) == 0)
    sample = sample.limit(4 * SAMPLED_KEYS).collect()
    found = sorted((url_key(url or ""), at or "", page_id or 0) for url, at, page_id in sample)
    return [found[i * len(found) // ranges] for i in range(1, ranges)] if found else []


def archive_pages(pages: DataFrame, folder: str, ranges: int | None = None) -> DataFrame:
    """Write pages as web archives in ``folder`` and return their merged capture index."""
    ranges = ranges or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    archives = write_archives(pages, folder).checkpoint(eager=True)
    return index_archives(archives, folder, range_bounds(pages, ranges))
