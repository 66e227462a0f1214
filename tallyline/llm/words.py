"""Dictionary-encoded word arrays for batches of text, so each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``n`` is ``distinct[codes[offsets[n]:offsets[n + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. `texts` must not contain nulls."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_nonempty).dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        offsets = offsets - np.searchsorted(np.flatnonzero(~is_nonempty), offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word occurrence belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a signed 64-bit hash of each distinct word."""
        encoded = self.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        ).view(np.int64)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` by text, given one value per word occurrence."""
        return np.bincount(self.owners(), values, len(self.lengths)).astype(np.float64)


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return signed 64-bit hashes of the lowercased, punctuation-free words, and per-text offsets.

    Words of up to 16 bytes are hashed directly from the buffer, which is faster than deduplicating
    them first.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\pM ]+", " "
    )
    data = b" ".join(
        [b"", *normalized.cast(pa.binary()).to_numpy(zero_copy_only=False), b" " * 16]
    )
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    starts, stops = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    sizes = stops - starts

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = _splitmix64_finalize(
        uint64_view[starts] & _PREFIX_MASKS.take(sizes, mode="clip")
    )
    over_8_idx = np.flatnonzero(sizes > 8)
    tails = uint64_view[starts[over_8_idx] + 8] & _PREFIX_MASKS.take(
        sizes[over_8_idx] - 8, mode="clip"
    )
    hashes[over_8_idx] = _splitmix64_finalize(hashes[over_8_idx] ^ tails)
    over_16_idx = np.flatnonzero(sizes > 16)
    spans = zip(starts[over_16_idx].tolist(), stops[over_16_idx].tolist())
    hashes[over_16_idx] = np.fromiter(
        (xxh3_64_intdigest(data[a:b]) for a, b in spans), np.uint64
    )

    text_ends = np.cumsum(pc.binary_length(normalized).to_numpy() + 1)
    return hashes.view(np.int64), np.append(0, np.searchsorted(starts, text_ends))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which is bijective and so introduces no collisions."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
