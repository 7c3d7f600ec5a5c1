"""Serialise small fixed-width records into compressed blobs for shuffling.

One Spark row per token would be several times the size of the corpus. Instead, each batch's records
for a shard are packed into a single compressed blob (a parcel), and Spark groups these by shard.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from fuelstats.llm.arrays import find_run_bounds

PARCEL_SCHEMA = "shard bigint, parcel binary"


def pack_records(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Compress records into one row per non-empty shard, preserving order within each shard."""
    sort_keys = np.sort(shards.astype(np.int64) << 32 | np.arange(len(shards)))
    shards = sort_keys >> 32
    raw_bytes = (
        records.view(np.uint8)
        .reshape(-1, records.itemsize)
        .take(sort_keys & 0xFFFFFFFF, axis=0)
    )
    bounds = find_run_bounds(shards)
    compressor = zstandard.ZstdCompressor(level=1)
    # Transpose to group bytes of equal significance, which are similar and compress better.
    parcels = [
        compressor.compress(raw_bytes[start:end].T.copy())
        for start, end in pairwise(bounds)
    ]
    return pa.record_batch(
        {"shard": shards[bounds[:-1]], "parcel": pa.array(parcels, pa.binary())}
    )


def unpack_records(parcels: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decompress the parcels and concatenate their records."""
    decompressor = zstandard.ZstdDecompressor()
    chunks = [np.zeros(0, dtype)]
    for parcel in parcels:
        raw_bytes = np.frombuffer(decompressor.decompress(parcel.as_buffer()), np.uint8)
        chunks.append(
            raw_bytes.reshape(dtype.itemsize, -1).T.copy().view(dtype).ravel()
        )
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(dtype)
