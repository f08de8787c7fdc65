"""Convert legacy ARC web archives to WARC, and read WARC records.

Archives are read as streams, one record in memory at a time, and one task works on
one file. Payloads are never shuffled: a first pass notes length and digest of every
record, Spark decides which ones repeat another, and each file is then converted
with the decisions on its own records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callwise.llm.common import saved
from callwise.llm.files import located, new_file, spread
from callwise.session import work_path

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_FIRST_FIELDS = ["url", "ip-address", "archive-date", "content-type", "archive-length"]


def opened(path: str) -> BinaryIO:
    """A plain or gzipped archive as a stream of its bytes."""
    store, name = located(path)
    raw = store.open_input_stream(name, compression=None)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if name.endswith(".gz") else raw, 1 << 20)


def _exactly(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise ValueError(f"archive ends {size - len(data)} bytes before the end of a record")
    return data


def _line(stream: BinaryIO) -> bytes:
    """The next line that isn't blank; empty at the end."""
    while (line := stream.readline()) and not line.strip():
        pass
    return line.rstrip(b"\r\n")


def arc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record after the version block.

    The version block names the fields of the header lines that follow, so versions 1
    and 2 are read alike. A URL may hold spaces; the other fields can't.
    """
    fields = _FIRST_FIELDS
    while line := _line(stream):
        text = line.decode("utf-8", "replace")
        version = text.startswith("filedesc:")
        values = text.rsplit(" ", len(text.split(" ")) - 1 if version else len(fields) - 1)
        if not values[-1].isdigit() or (not version and len(values) != len(fields)):
            raise ValueError(f"not an archive header line: {text[:200]}")
        block = _exactly(stream, int(values[-1]))
        if version:
            named = [x for x in block.decode("utf-8", "replace").splitlines() if x.lower().startswith("url ")]
            fields = named[0].lower().split() if named else _FIRST_FIELDS
        else:
            yield dict(zip(fields, values)), block


def _parts(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header, with the blank line, and payload; a block without header is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, gap, payload = block.partition(b"\r\n\r\n")
    return head + gap, payload


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(path: str, place: int) -> str:
    """The same identifier whenever the same record of the same file is converted."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rsplit('/', 1)[-1]}#{place}')}>"


def _date(stamp: str) -> str:
    """``YYYYMMDDhhmmss``, or a shorter stamp, as an ISO time."""
    full = (stamp + "19700101000000"[len(stamp):])[:14]
    return f"{full[:4]}-{full[4:6]}-{full[6:8]}T{full[8:10]}:{full[10:12]}:{full[12:]}Z"


def arc_index(archives: DataFrame) -> DataFrame:
    """One row per record of the files in ``path``: place, id, header, payload length and digest."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            with opened(path) as stream:
                for place, (fields, block) in enumerate(arc_records(stream)):
                    head, payload = _parts(block)
                    rows.append((path, place, record_id(path, place), fields["url"], fields["archive-date"], head.decode("latin-1"), len(payload), digest(payload)))
                    if len(rows) == 5000:
                        yield pd.DataFrame(rows)
                        rows = []
            yield pd.DataFrame(rows, columns=range(8))

    return spread(archives.select("path")).mapInPandas(run, "path string, place long, record_id string, url string, stamp string, http string, payload_bytes long, payload_digest string")


def revisits(index: DataFrame, rank: Column, least_bytes: int = 0) -> DataFrame:
    """Records that repeat the payload of another: ``path``, ``place``, ``refers_to``.

    Of equal payloads of at least ``least_bytes`` bytes, the one with the largest
    ``rank`` stays a response; of equal ranks, the one with the largest record id.
    """
    sized = index.where(F.col("payload_bytes") >= least_bytes).select("path", "place", "record_id", "payload_bytes", "payload_digest", F.struct(rank.alias("rank"), "record_id").alias("by"))
    originals = sized.groupBy("payload_digest", "payload_bytes").agg(F.max("by").alias("kept"), F.count("*").alias("n")).where("n > 1")
    return sized.join(originals, ["payload_digest", "payload_bytes"]).where("record_id != kept.record_id").select("path", "place", F.col("kept.record_id").alias("refers_to"))


def warc_record(kind: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    """One WARC 1.1 record, as a gzip member of its own."""
    lines = [("WARC-Type", kind), *fields, ("WARC-Block-Digest", f"sha1:{digest(block)}"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 1, mtime=0)


def to_warc(archives: DataFrame, repeats: DataFrame) -> DataFrame:
    """Write a WARC file for every ARC file in ``path``; returns the ``path`` of each.

    ``repeats`` comes from :func:`revisits`; these records keep their HTTP header and
    point to the record that holds the payload. ``WARC-Payload-Length`` is an extension
    field with the length of the full payload.
    """
    folder = work_path(archives.sparkSession, "warc")
    known = archives.select("path").join(repeats.groupBy("path").agg(F.collect_list(F.struct("place", "refers_to")).alias("repeats")), "path", "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, repeated in zip(batch["path"], batch["repeats"]):
                refers = {r["place"]: r["refers_to"] for r in (repeated if repeated is not None else [])}
                out = new_file(folder, ".warc.gz")
                store, name = located(out)
                with opened(path) as stream, store.open_output_stream(name, compression=None) as sink:
                    for place, (fields, block) in enumerate(arc_records(stream)):
                        head, payload = _parts(block)
                        kind = "revisit" if place in refers else "response" if head else "resource"
                        named = [("WARC-Record-ID", record_id(path, place)), ("WARC-Target-URI", fields["url"]), ("WARC-Date", _date(fields["archive-date"])), ("WARC-IP-Address", fields["ip-address"]),
                                 ("Content-Type", "application/http; msgtype=response" if head else fields["content-type"]), ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Payload-Length", str(len(payload)))]
                        if place in refers:
                            named += [("WARC-Refers-To", refers[place]), ("WARC-Profile", _PROFILE)]
                        sink.write(warc_record(kind, named, head if place in refers else block))
                yield pd.DataFrame({"path": [out]})

    return saved(spread(known).mapInPandas(run, "path string"), "warc-files")


def warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Lower-cased header fields and block of every record."""
    while line := _line(stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, _exactly(stream, int(fields["content-length"]))


def read_warc(files: DataFrame, payloads: bool = False) -> DataFrame:
    """One row per record of the WARC files in ``path``.

    Digest and length are those of the full payload, also for revisits. The payload of
    a response is compared with its digest; a difference is an error.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["record_id", "record_type", "url", "date", "http", "payload_bytes", "payload_digest", "refers_to", "payload"]
        for path in (p for batch in batches for p in batch["path"]):
            rows, held = [], 0
            with opened(path) as stream:
                for fields, block in warc_records(stream):
                    head, payload = _parts(block)
                    told = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] != "revisit" and told != digest(payload):
                        raise ValueError(f"damaged payload in {path}: {fields['warc-record-id']}")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), fields.get("warc-date"), head.decode("latin-1"), int(fields["warc-payload-length"]), told, fields.get("warc-refers-to"), payload if payloads else None))
                    held += len(block) if payloads else 1000
                    if held > 1 << 24:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    return spread(files.select("path")).mapInPandas(run, "record_id string, record_type string, url string, date string, http string, payload_bytes long, payload_digest string, refers_to string, payload binary")


def converted(archives: DataFrame, rank: Column, least_bytes: int = 0) -> DataFrame:
    """Convert the ARC files in ``path`` and read the WARC files back."""
    repeats = saved(revisits(saved(arc_index(archives), "arc-index"), rank, least_bytes), "revisits")
    return read_warc(to_warc(archives, repeats))
