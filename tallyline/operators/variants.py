"""Partition-local matching of strings in a group that share a single-character deletion variant."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, plus any buffered rows of the group the slice starts in.
_SLICE_BYTES = 2**16

# Strings use a polynomial hash modulo 2**64. The base is odd and so has a modular inverse, which
# is used to shift a suffix left by the 1 to 4 bytes of a deleted character.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_POWERS = np.array(
    [pow(_HASH_BASE, -n_bytes, 2**64) for n_bytes in range(5)], np.uint64
)

Batches = Iterator[pa.RecordBatch]


def shared_variants(batches: Batches) -> Batches:
    """Yield each row's `left` and `right` once per `variant` found on both sides of its group.

    Input rows must be sorted by the `group` hash, and have `text` and one of `left` or `right` set.
    """
    for batch in _rebatch_by_group(batches):
        row_indices, variants = _hash_deletion_variants(batch["text"])
        variants += batch["group"].to_numpy()[row_indices]
        is_left = batch["left"].is_valid().to_numpy(zero_copy_only=False)[row_indices]
        is_shared = pc.is_in(
            variants, _intersect(variants[is_left], variants[~is_left])
        )
        is_shared = is_shared.to_numpy(zero_copy_only=False)
        matches = batch.select(["left", "right"]).take(row_indices[is_shared])
        yield matches.append_column("variant", pa.array(variants[is_shared]))


def _rebatch_by_group(batches: Batches) -> Batches:
    """Yield the same rows in small batches that end on group boundaries."""
    buffer, buffered_group = [], None
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1) // _SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            groups = batch["group"][start:stop].to_numpy()
            if groups[-1] != buffered_group:
                last_group_start = start + int(np.searchsorted(groups, groups[-1]))
                if buffer or last_group_start > start:
                    yield pa.concat_batches([*buffer, batch[start:last_group_start]])
                buffer = []
                buffered_group = groups[-1]
                start = last_group_start
            buffer.append(batch[start:stop])
    if buffer:
        yield pa.concat_batches(buffer)


def _hash_deletion_variants(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hashes for each string and all of its single-character deletions."""
    # Append a terminator to each string, so that deleting it yields the original string.
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "\0", "")
    lengths = pc.binary_length(terminated).to_numpy()
    end_offsets = np.cumsum(lengths)
    data = np.frombuffer(terminated.buffers()[2], np.uint8, end_offsets[-1])
    byte_positions = np.arange(len(data)) - np.repeat(end_offsets - lengths, lengths)
    terms = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))[
        byte_positions
    ] * (data + 1)
    terms[end_offsets - 1] = 0
    prefix_sums = np.append(np.uint64(0), np.cumsum(terms))

    char_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    row_indices = np.repeat(
        np.arange(len(texts)), pc.utf8_length(terminated).to_numpy()
    )
    char_prefix_sums = prefix_sums[char_offsets]
    prefix_hashes = (
        char_prefix_sums[:-1] - prefix_sums[end_offsets - lengths][row_indices]
    )
    suffix_hashes = prefix_sums[end_offsets][row_indices] - char_prefix_sums[1:]
    hashes = (
        prefix_hashes + suffix_hashes * _INVERSE_POWERS[np.diff(char_offsets)]
    ).view(np.int64)
    # Deletions within a run of equal characters give the same string, so keep only the last.
    is_run_end = np.append(
        (hashes[1:] != hashes[:-1]) | (row_indices[1:] != row_indices[:-1]), True
    )
    return row_indices[is_run_end], hashes[is_run_end]


def _intersect(left: np.ndarray, right: np.ndarray) -> pa.Array:
    sorted_sides = np.sort(left), np.sort(right)
    distinct = (
        np.append(side[:1], side[1:][side[1:] != side[:-1]]) for side in sorted_sides
    )
    merged = np.sort(np.concatenate(list(distinct)))
    return pa.array(merged[1:][merged[1:] == merged[:-1]])
