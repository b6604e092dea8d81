"""Compact shuffle encoding for postings, i.e. (shingle, document id) pairs, as one binary row per bucket.

As the bucket count grows, fewer postings in a row share a document and raw ids compress less well. Ids are
therefore delta-encoded in one byte each, falling back to the full id when the delta doesn't fit.
"""

import numpy as np
import pyarrow as pa

from ridecast.llm.text import runs

PACKED_SCHEMA = "bucket int, shingles binary, id_steps binary, full_ids binary"
_FULL_ID_SENTINEL = 255


def pack_postings(
    buckets: np.ndarray, shingles: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Encode postings as one row per bucket, preserving their order. Any ids work, but ascending ids compress best."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    shingles = shingles[order]
    doc_ids = doc_ids[order]
    starts, _ = runs(buckets)
    deltas = np.minimum(
        np.diff(doc_ids, prepend=0).view(np.uint64), _FULL_ID_SENTINEL
    ).astype(np.uint8)
    deltas[starts] = _FULL_ID_SENTINEL
    full_id_indices = np.flatnonzero(deltas == _FULL_ID_SENTINEL)
    return pa.record_batch(
        {
            "bucket": buckets[starts].astype(np.int32),
            "shingles": _split_to_binary_array(shingles, starts),
            "id_steps": _split_to_binary_array(deltas, starts),
            "full_ids": _split_to_binary_array(
                doc_ids[full_id_indices], np.searchsorted(full_id_indices, starts)
            ),
        }
    )


def unpack_postings(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode packed rows into shingles and document ids. The rows may be in any order."""
    deltas = _concat_binary_array(packed["id_steps"], np.uint8)
    full_id_indices = np.flatnonzero(deltas == _FULL_ID_SENTINEL)
    doc_ids = np.cumsum(deltas, dtype=np.int64)
    doc_ids += np.repeat(
        _concat_binary_array(packed["full_ids"], np.int64) - doc_ids[full_id_indices],
        np.diff(full_id_indices, append=len(deltas)),
    )
    return _concat_binary_array(packed["shingles"], np.int64), doc_ids


def _split_to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split ``values`` at the ``starts`` indices and return one binary element per segment."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def _concat_binary_array(segments: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(segments.to_numpy()), dtype)
