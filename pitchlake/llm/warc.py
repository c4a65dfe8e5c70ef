"""Write pages to WARC archives, make the archives seekable, and read records by offset.

An archive stored as a single gzip stream is compact but can only be read sequentially. `normalize_archives`
decompresses it once and rewrites each record as a separate gzip member, along with an index of member offsets.
Any task can then fetch any record, and the file is still a standard `.warc.gz`.
"""

from __future__ import annotations

import gzip
import io
import json
import posixpath
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake.llm.columns import sanitize_text
from pitchlake.llm.shared_files import (
    commit_manifest,
    unique_path_stem,
    repartition_files,
)
from pitchlake.llm.warc_records import (
    MalformedRecordError,
    record_to_row,
    build_page_record,
    read_block,
    read_header,
    iter_record_bytes,
)
from pitchlake.operators.joins import attach, broadcast_if_small
from pitchlake.session import materialize
from pitchlake.sources.filesystem import Path
from pitchlake.sources.task_files import create, open_file

# Uncompressed size at which the writer rolls over to a new archive. A single task must decompress each archive.
ARCHIVE_BYTES = 1 << 30

_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_RECORD_SCHEMA = (
    "archive string, offset long, record_type string, url string, page_id long, refers_to long, "
    "payload binary, payload_bytes long, payload_digest string"
)

_GZIP_WBITS = zlib.MAX_WBITS | 16
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096


class CorruptArchiveError(RuntimeError):
    """Raised when an archive yields fewer records than expected."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row to single-stream gzip archives and return the manifest: `archive`, `n_records`.

    The payload is `html` encoded as UTF-8, with null treated as empty. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: rows with the smallest `page_id` become response records, and the rest
    become revisit records that refer to that page. A null id sorts last and is never the target of a revisit.
    A null `url` is written as about:blank, and there is no length limit on URLs or pages. Other columns are
    ignored, and empty input produces no archives.
    """
    output_dir = Path(pages.sparkSession, output_dir).qualified()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(rows: Iterator[dict]) -> Iterator[dict]:
        records = (build_page_record(**row, date=date) for row in rows)
        for first_record in records:
            archive = f"{unique_path_stem(output_dir, 'pages')}.warc.gz"
            n_records = 0
            with create(archive) as file, gzip.GzipFile(
                "", "wb", compression_level, file, mtime=0
            ) as stream:
                bytes_written = 0
                for record in chain([first_record], records):
                    bytes_written, n_records = (
                        bytes_written + stream.write(record),
                        n_records + 1,
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield {"archive": archive, "n_records": n_records}

    payload = sanitize_text("html").cast("binary").alias("payload")
    captures = _mark_duplicate_payloads(
        pages.select(F.col("page_id").cast("long"), "url", payload), min_revisit_bytes
    )
    return commit_manifest(
        _map_partitions(captures, write_partition, "archive string, n_records long"),
        output_dir,
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List the path of each non-empty `archive` in a directory that has no manifest, such as crawler output."""
    return spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    ).selectExpr("path AS archive")


def normalize_archives(
    archives: DataFrame, output_dir: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite each listed `archive` with one gzip member per record, and write a JSON Lines `index` next to it.

    Sources may be single-stream gzip, multi-member gzip or uncompressed. They are streamed, so a task holds one
    compressed record at a time. Headers and blocks are preserved byte for byte. The returned manifest has
    `source`, `archive`, `index`, `n_records` and `error`. For a corrupt source, the complete records before the
    corruption are kept and `error` describes the failure. If `archives` has an `n_records` column, a record count
    mismatch is also reported as an error. Null paths are skipped and duplicate paths are processed once.
    """
    output_dir = Path(archives.sparkSession, output_dir).qualified()

    def normalize_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            result = _normalize_file(row["archive"], output_dir, compression_level)
            if row["n_records"] not in (None, result["n_records"]):
                result.setdefault("error", f"{row['n_records']} records were written")
            yield result

    expected_count = (
        F.max("n_records" if "n_records" in archives.columns else F.lit(None))
        .cast("long")
        .alias("n_records")
    )
    sources = repartition_files(
        archives.where("archive IS NOT NULL").groupBy("archive").agg(expected_count)
    )
    schema = "source string, archive string, index string, n_records long, error string"
    return commit_manifest(
        _map_partitions(sources, normalize_partition, schema), output_dir
    )


def read_index(manifest: DataFrame, allow_partial: bool = False) -> DataFrame:
    """Read the index of normalized archives: `archive`, `offset`, `length`, `record_id`, `record_type` and `url`.

    Missing fields are null, and an empty manifest produces no rows. Raises `CorruptArchiveError` if a source was
    corrupt, unless `allow_partial` is set, in which case the records before the corruption are included.
    """
    if not allow_partial and (corrupt := manifest.where("error IS NOT NULL").first()):
        raise CorruptArchiveError(
            f"{corrupt.source} ends after {corrupt.n_records} records: {corrupt.error}"
        )

    def read_entries(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with _open_buffered(row["index"]) as lines:
                yield from (
                    json.loads(line) | {"archive": row["archive"]} for line in lines
                )

    return _map_partitions(
        repartition_files(manifest.select("archive", "index")),
        read_entries,
        _INDEX_SCHEMA,
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch and decompress only the records listed in `index`, which may be freely filtered or repartitioned.

    Duplicate entries are fetched again, and entries with a null `archive`, `offset` or `length` are skipped.
    An empty index produces no rows.
    """

    def fetch_records(entries: Iterator[dict]) -> Iterator[dict]:
        for archive, members in groupby(entries, itemgetter("archive")):
            with _open_buffered(archive) as file:
                for member in members:
                    file.seek(member["offset"])
                    record = io.BytesIO(
                        zlib.decompress(file.read(member["length"]), _GZIP_WBITS)
                    )
                    header = read_header(record)
                    yield member | record_to_row(
                        header, b"".join(read_block(record, header))
                    )

    sorted_index = (
        index.select("archive", "offset", "length")
        .dropna()
        .sortWithinPartitions("archive", "offset")
    )
    return _map_partitions(sorted_index, fetch_records, _RECORD_SCHEMA)


def _mark_duplicate_payloads(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to`, the original's `page_id` for each duplicate payload.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    hashed = captures.withColumn("content", F.unhex(F.sha2("payload", 256)))
    eligible = materialize(
        hashed.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "content"
        )
    )
    originals = eligible.groupBy("content").agg(F.min("page_id").alias("refers_to"))
    revisits = materialize(
        attach(eligible, originals, ["content"])
        .where("NOT page_id <=> refers_to")
        .distinct()
    )
    return attach(
        hashed, broadcast_if_small(revisits, revisits.count()), ["page_id", "content"]
    ).drop("content")


def _normalize_file(source: str, output_dir: str, compression_level: int) -> dict:
    stem = unique_path_stem(
        output_dir, posixpath.basename(source).partition(".")[0][:100]
    )
    result = {
        "source": source,
        "archive": f"{stem}.warc.gz",
        "index": f"{stem}.index.jsonl",
        "n_records": 0,
    }
    with _open_buffered(source) as file, create(result["archive"]) as archive, create(
        result["index"]
    ) as index:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if file.peek(2).startswith(b"\x1f\x8b")
            else file
        )
        try:
            while header := read_header(stream):
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
                member = b"".join(
                    [
                        *map(compressor.compress, iter_record_bytes(stream, header)),
                        compressor.flush(),
                    ]
                )
                entry = {
                    "offset": archive.tell(),
                    "length": len(member),
                    "record_id": header.fields.get("warc-record-id"),
                    "record_type": header.fields.get("warc-type"),
                    "url": header.fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                result["n_records"] += 1
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            result["error"] = str(exc)
    return result


def _open_buffered(path: str) -> BinaryIO:
    return io.BufferedReader(open_file(path), _BUFFER_BYTES)


def _map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Stream the rows of each partition through `func`, emitting the results in Arrow batches of bounded size."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for result in func(row for batch in batches for row in batch.to_pylist()):
            buffer.append(result)
            buffered_bytes += len(result.get("payload") or b"") + len(
                result.get("url") or ""
            )
            if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)
