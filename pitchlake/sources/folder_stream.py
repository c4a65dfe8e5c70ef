"""A streaming source of new and modified files under a directory. This module is pickled by value.

Offset size is bounded regardless of file count: an offset holds the latest modification time (the watermark) and one
checksum per hash bucket of the listing. Spark starts no micro-batch while the offset is unchanged. Subdirectories are
hashed into shards ("lanes"), and a micro-batch has one partition per shard with a changed checksum. Each task emits the
files newer than the previous watermark. If the older files no longer match a bucket's checksum, a file was overwritten
or arrived with an old timestamp, so that bucket's older files are emitted again. Delivery is therefore at-least-once,
with few duplicates.
"""

from __future__ import annotations

import hashlib
import sys
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from pitchlake.sources.task_files import (
    FILE_ENTRY_DDL,
    FileEntry,
    iter_entry_batches,
    list_folder,
    walk_folder,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shard count and hash buckets per shard. Shard 0 holds top-level files; subdirectories are hashed across the rest.
LANES, SLICES_PER_LANE = 16, 256


class FolderChangesDataSource(DataSource):
    """Streams new and modified files. The `folder` option must be a fully qualified path."""

    @classmethod
    def name(cls) -> str:
        return "folder_changes"

    def schema(self) -> str:
        return FILE_ENTRY_DDL

    def streamReader(self, schema: StructType) -> FolderStreamReader:
        return FolderStreamReader(self.options["folder"])


@dataclass
class ListingPartition(InputPartition):
    """One shard of the listing, with the watermark and bucket checksums from the previous offset."""

    number: int
    newest: int | None
    checksums: dict[str, int]


class FolderStreamReader(DataSourceStreamReader):
    def __init__(self, directory: str):
        self._folder = directory

    def initialOffset(self) -> dict:
        return {"newest": None, "lanes": [{} for _ in range(LANES)]}

    def latestOffset(self) -> dict:
        watermark = None
        shards = [Counter() for _ in range(LANES)]
        for shard, file in self._files():
            bucket, checksum = _get_bucket_and_checksum(file)
            shards[shard][bucket] ^= checksum
            watermark = (
                file.millis if watermark is None else max(watermark, file.millis)
            )
        return {
            "newest": watermark,
            "lanes": [dict(sorted(checksums.items())) for checksums in shards],
        }

    def partitions(self, start: dict, end: dict) -> list[ListingPartition]:
        changed_shards = [
            shard
            for shard in range(LANES)
            if start["lanes"][shard] != end["lanes"][shard]
        ]
        return [
            ListingPartition(shard, start["newest"], start["lanes"][shard])
            for shard in changed_shards
        ]

    def read(self, partition: ListingPartition) -> Iterator[pa.RecordBatch]:
        return iter_entry_batches(self._changes(partition))

    def _changes(self, partition: ListingPartition) -> Iterator[FileEntry]:
        checksum_diffs = Counter(partition.checksums)
        for _, file in self._files(partition.number):
            if partition.newest is None or file.millis > partition.newest:
                yield file
            else:
                bucket, checksum = _get_bucket_and_checksum(file)
                checksum_diffs[bucket] ^= checksum
        if any(checksum_diffs.values()):
            older_files = (
                file
                for _, file in self._files(partition.number)
                if file.millis <= partition.newest
            )
            yield from (
                file
                for file in older_files
                if checksum_diffs[_get_bucket_and_checksum(file)[0]]
            )

    def _files(
        self, shard_filter: int | None = None
    ) -> Iterator[tuple[int, FileEntry]]:
        for entry in list_folder(self._folder):
            shard = (
                0
                if entry.is_file
                else 1 + zlib.crc32(entry.path.encode()) % (LANES - 1)
            )
            if shard_filter in (None, shard):
                yield from (
                    (shard, file)
                    for file in ([entry] if entry.is_file else walk_folder(entry.path))
                )


def _get_bucket_and_checksum(file: FileEntry) -> tuple[str, int]:
    """Return the file's hash bucket and its contribution to that bucket's XOR checksum."""
    digest = hashlib.blake2b(
        f"{file.millis} {file.length} {file.path}".encode(), digest_size=8
    ).digest()
    return str(zlib.crc32(file.path.encode()) % SLICES_PER_LANE), int.from_bytes(
        digest, signed=True
    )
