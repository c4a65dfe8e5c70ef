"""Store documents as packed token id matrices, in NumPy files that a trainer can memory-map.

Each task tokenizes its own documents and packs them with best-fit decreasing, one shard at a time, so no tokens
are shuffled. A document is split only if it exceeds a row, and is never truncated. A shard consists of two files.

`<shard>.ids.npy`
    The token matrix, one right-padded sequence per row: uint16, or uint32 for larger vocabularies.
`<shard>.segments.npz`
    `position_ids`: a matrix of positions that restart at 0 for each segment and are 0 in the padding.
    `cu_seqlens`: for each row, 0 followed by its cumulative segment lengths. The entries for row i lie between
    `row_offsets[i]` and `row_offsets[i + 1]`.
    `doc_id`, `has_doc_id`, `piece` and `start`: the source of each segment, in row-major order.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchlake.llm.best_fit import best_fit_decreasing
from pitchlake.llm.bpe import ID_TYPE
from pitchlake.llm.packing import CAPACITY
from pitchlake.llm.ragged import from_binary, lengths_to_offsets
from pitchlake.llm.shared_files import (
    commit_manifest,
    unique_path_stem,
    repartition_files,
)
from pitchlake.llm.tokens import (
    CHUNK_SCHEMA,
    select_id_and_text,
    pack_token_ids,
    iter_chunk_batches,
)
from pitchlake.llm.vocabulary import Vocabulary
from pitchlake.sources.filesystem import Path
from pitchlake.sources.task_files import create, open_file

TOKENS_PER_SHARD = 8 << 20


def write_token_shards(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    eos_id: int,
    capacity: int = CAPACITY,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Write shards of about `shard_tokens` tokens and return the manifest: `shard`, `n_rows`, `n_segments`, `n_tokens`.

    `eos_id` terminates each document and pads the rows, so a null or empty text becomes a single-token segment.
    Duplicate rows and null `doc_id`s are preserved. Other columns are ignored, and empty input produces an
    empty manifest.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    output_dir = Path(documents.sparkSession, output_dir).qualified()
    id_dtype = np.dtype("<u2" if max(len(vocabulary) - 1, eos_id) < 1 << 16 else "<u4")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _group_into_shards(
            iter_chunk_batches(batches, vocabulary, capacity, eos_id), shard_tokens
        ):
            matrix, segments = _pack_shard(chunks, capacity, id_dtype.type(eos_id))
            shard = unique_path_stem(output_dir, "shard")
            _save_shard(shard, matrix, segments)
            counts = {
                "n_rows": len(matrix),
                "n_segments": len(chunks),
                "n_tokens": chunks["length"].to_numpy().sum(),
            }
            yield pa.RecordBatch.from_pylist([{"shard": shard, **counts}])

    shards = select_id_and_text(documents).mapInArrow(
        write_partition, "shard string, n_rows long, n_segments long, n_tokens long"
    )
    return commit_manifest(shards, output_dir)


def load_shard(shard: str) -> dict[str, np.ndarray]:
    """Load all arrays of a shard, with the token matrix under the key `ids`."""
    with open_file(f"{shard}.ids.npy") as ids_file, open_file(
        f"{shard}.segments.npz"
    ) as segments_file:
        return {"ids": np.load(ids_file), **np.load(io.BytesIO(segments_file.read()))}


def read_segments(manifest: DataFrame) -> DataFrame:
    """Read the segments of the shards in `manifest`.

    Returns the columns of `tokens.tokenize_into_chunks` plus `shard`, `row` and `offset`. Null `doc_id`s are read
    back as null, and an empty manifest produces no rows.
    """

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _read_shard_segments(shard)
            for batch in batches
            for shard in batch["shard"].to_pylist()
        )

    shards = repartition_files(manifest.select("shard"))
    return shards.mapInArrow(
        read_partition, f"{CHUNK_SCHEMA}, shard string, row long, offset long"
    )


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Group chunks into shards, flushing each shard as soon as it holds at least `shard_tokens` tokens."""
    buffer, buffered_tokens = [], 0
    for batch in batches:
        while len(batch):
            running_totals = buffered_tokens + np.cumsum(batch["length"].to_numpy())
            n_chunks = min(
                int(np.searchsorted(running_totals, shard_tokens)) + 1, len(batch)
            )
            buffer.append(batch[:n_chunks])
            batch = batch[n_chunks:]
            buffered_tokens = running_totals[n_chunks - 1]
            if buffered_tokens >= shard_tokens:
                yield pa.Table.from_batches(buffer)
                buffer, buffered_tokens = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_shard(
    chunks: pa.Table, capacity: int, pad_id: np.integer
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    lengths = chunks["length"].to_numpy()
    rows, offsets = best_fit_decreasing(lengths, capacity)
    matrix = np.full((rows.max() + 1, capacity), pad_id)
    positions = np.arange(capacity, dtype=np.min_scalar_type(capacity - 1))
    position_ids = np.zeros(matrix.shape, positions.dtype)
    for row, offset, ids in zip(
        rows.tolist(), offsets.tolist(), _iter_pieces(chunks["ids"])
    ):
        matrix[row, offset : offset + len(ids)] = ids
        position_ids[row, offset : offset + len(ids)] = positions[: len(ids)]

    order = np.lexsort((offsets, rows))
    metadata = chunks.select(["doc_id", "piece", "start"]).take(order)
    return matrix, {
        "position_ids": position_ids,
        "cu_seqlens": np.insert(
            (offsets + lengths)[order], np.flatnonzero(offsets[order] == 0), 0
        ).astype(np.int32),
        "row_offsets": lengths_to_offsets(np.bincount(rows) + 1),
        "doc_id": metadata["doc_id"].fill_null(0).to_numpy(),
        "has_doc_id": metadata["doc_id"].is_valid().to_numpy(),
        "piece": metadata["piece"].to_numpy(),
        "start": metadata["start"].to_numpy(),
    }


def _iter_pieces(column: pa.ChunkedArray) -> Iterator[np.ndarray]:
    for array in column.chunks:
        ids, offsets = from_binary(array, ID_TYPE)
        yield from np.split(ids, offsets[1:-1])


def _save_shard(
    shard: str, matrix: np.ndarray, segments: dict[str, np.ndarray]
) -> None:
    with create(f"{shard}.ids.npy") as file:
        np.save(file, matrix)
    # Position ids are runs of consecutive integers, so even the fastest level compresses them about 50x.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(
        zip_buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
    ) as archive:
        for name, array in segments.items():
            with archive.open(f"{name}.npy", "w", force_zip64=True) as member:
                np.save(member, array)
    with create(f"{shard}.segments.npz") as file:
        file.write(zip_buffer.getbuffer())


def _read_shard_segments(shard: str) -> pa.RecordBatch:
    arrays = load_shard(shard)
    matrix = arrays["ids"]
    cu_seqlens = arrays["cu_seqlens"].astype(np.int64)
    row_offsets = arrays["row_offsets"]
    end_indices = np.flatnonzero(cu_seqlens)
    offsets = cu_seqlens[end_indices - 1]
    lengths = cu_seqlens[end_indices] - cu_seqlens[end_indices - 1]
    token_mask = np.arange(matrix.shape[1]) < cu_seqlens[row_offsets[1:] - 1, None]
    return pa.record_batch(
        {
            "doc_id": pa.array(arrays["doc_id"], mask=~arrays["has_doc_id"]),
            "piece": arrays["piece"],
            "start": arrays["start"],
            "length": lengths,
            "ids": pack_token_ids(matrix[token_mask], lengths_to_offsets(lengths)),
            "shard": pa.repeat(shard, len(end_indices)),
            "row": np.repeat(np.arange(len(matrix)), np.diff(row_offsets) - 1),
            "offset": offsets,
        }
    )
