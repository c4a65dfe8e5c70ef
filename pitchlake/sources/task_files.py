"""Helpers for listing, reading and decoding files within a task. This module is pickled by value for executors."""

from __future__ import annotations

import codecs
import errno
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BOM_ENCODINGS = {
    codecs.BOM_UTF8: "UTF-8",
    codecs.BOM_UTF16_LE: "UTF-16LE",
    codecs.BOM_UTF16_BE: "UTF-16BE",
}
DECLARED = re.compile(rb"""<\?xml(?=\s)[^>]*?\sencoding\s*=\s*(["'])([^>]*?)\1""")

# IANA charset names that Python lacks or interprets differently, and Python codecs that are not character sets.
_PYTHON_CODEC_ALIASES = {
    "UTF-16": "utf-16-be",
    "UTF-32": "utf-32-be",
    "WINDOWS-874": "cp874",
    "WINDOWS-31J": "cp932",
}
_NON_CHARSET_CODECS = {
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
    "utf-8-sig",
}

FILE_ENTRY_DDL = "path string, millis long, length long"
_FILE_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "millis": pa.int64(), "length": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000
_HIDDEN_PREFIXES = ("_", ".")

# Buffered conversion results are flushed to Spark once they reach this size.
CHUNK_BYTES = 1 << 20


class FileEntry(NamedTuple):
    """A file's path, modification time and size. For a directory, the time and size are None."""

    path: str
    millis: int | None = None
    length: int | None = None

    @property
    def is_file(self) -> bool:
        return self.length is not None


def create(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def write_file_atomically(uri: str, chunks: Iterable[bytes]) -> int:
    """Write to a hidden temporary file, rename it to `uri` once complete, and return the bytes written."""
    temp_uri = f"{posixpath.dirname(uri)}/.{uuid.uuid4().hex}"
    with create(temp_uri) as file:
        bytes_written = sum(map(file.write, chunks))
    filesystem, path = resolve_filesystem(uri)
    filesystem.move(resolve_filesystem(temp_uri)[1], path)
    return bytes_written


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_bytes(uri: str) -> bytes | None:
    """Return the file's content, or None if it no longer exists."""
    try:
        with open_file(uri) as file:
            return file.read()
    except FileNotFoundError:
        return None


def list_folder(directory: str) -> Iterator[FileEntry]:
    """Yield files, including empty ones, and subdirectories. As in Spark, skip names starting with '_' or '.'."""
    for info in _children(*resolve_filesystem(directory)):
        if info.base_name.startswith(_HIDDEN_PREFIXES):
            continue
        if info.is_file:
            yield FileEntry(
                f"{directory}/{info.base_name}", info.mtime_ns // 1_000_000, info.size
            )
        elif info.type == fs.FileType.Directory:
            yield FileEntry(f"{directory}/{info.base_name}")


def walk_folder(directory: str) -> Iterator[FileEntry]:
    """Recursively yield files, listing one directory at a time. Missing directories are treated as empty."""
    with suppress(FileNotFoundError):
        for entry in list_folder(directory):
            yield from [entry] if entry.is_file else walk_folder(entry.path)


def find_files(directory: str, relative_paths: Iterable[str]) -> Iterator[FileEntry]:
    """Yield the files among `relative_paths` that `walk_folder` would return, without listing any directory."""
    filesystem, root = resolve_filesystem(directory)
    for path in relative_paths:
        # '..' counts as a hidden name, which prevents path traversal.
        if "\0" in path or any(
            not name or name.startswith(_HIDDEN_PREFIXES) for name in path.split("/")
        ):
            continue
        try:
            info = filesystem.get_file_info(f"{root}/{path}")
        except OSError as error:
            if error.errno != errno.ENAMETOOLONG:
                raise
            continue
        if info.is_file:
            yield FileEntry(
                f"{directory}/{path}", info.mtime_ns // 1_000_000, info.size
            )


def iter_entry_batches(entries: Iterator[FileEntry]) -> Iterator[pa.RecordBatch]:
    while batch := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch, strict=True)), _FILE_ENTRY_ARROW_SCHEMA)


def map_files(
    convert: Callable, batches: Iterable[pa.Array], result_type: pa.DataType
) -> Iterator[pa.Array]:
    """Apply `convert` to each value in order. To bound memory, deserialize one file at a time and yield in chunks."""
    null_result = pa.array([convert(None)], result_type)
    for batch in batches:
        chunk, n_bytes = [], 0
        for value in batch:
            chunk.append(
                pa.array([convert(value.as_py())], result_type)
                if value.is_valid
                else null_result
            )
            n_bytes += chunk[-1].get_total_buffer_size()
            if n_bytes >= CHUNK_BYTES:
                yield pa.concat_arrays(chunk)
                chunk, n_bytes = [], 0
        if chunk:
            yield pa.concat_arrays(chunk)


def decode_xml(content: bytes | None) -> tuple[str, str | None]:
    """Return the encoding and decoded text, using the BOM, then the XML declaration, then UTF-8 as the default.

    The text is None if `content` is None, the encoding is unknown or decoding fails.
    """
    if content is None:
        return "UTF-8", None
    if bom := next(filter(content.startswith, BOM_ENCODINGS), None):
        encoding = BOM_ENCODINGS[bom]
        content = content.removeprefix(bom)
    else:
        declaration = DECLARED.match(content)
        encoding = declaration[2].upper().decode("latin-1") if declaration else "UTF-8"
    try:
        return encoding, (
            content.decode(codec) if (codec := lookup_codec(encoding)) else None
        )
    except (LookupError, ValueError):
        return encoding, None


def lookup_codec(name: str) -> str | None:
    """Return the Python codec name for an uppercase charset name, or None if it is not a known charset."""
    try:
        codec = codecs.lookup(_PYTHON_CODEC_ALIASES.get(name, name)).name
    except (LookupError, ValueError):
        return None
    return None if codec in _NON_CHARSET_CODECS else codec


def _children(filesystem: fs.FileSystem, path: str) -> Iterator[fs.FileInfo]:
    """Yield directory entries. Local ones are scanned lazily; elsewhere PyArrow only returns a full listing."""
    if isinstance(filesystem, fs.LocalFileSystem):
        with os.scandir(path) as entries:
            yield from (filesystem.get_file_info(entry.path) for entry in entries)
    else:
        yield from filesystem.get_file_info(fs.FileSelector(path))


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
