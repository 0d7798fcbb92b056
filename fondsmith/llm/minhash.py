"""Shingle sets and their one-permutation MinHash sketches, computed inside a task.

Each shingle is hashed once. The hash's leading bits choose a bin, and each bin keeps its smallest
hash. An empty bin borrows from the first filled bin in a random order of its own, which is the
optimal densification of Shrivastava (2017). Two sets then agree in a bin with a probability equal
to their Jaccard similarity.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fondsmith.llm.words import counts_to_offsets, splitmix64, split_words

SKETCH_TYPE = "n_shingles long, fingerprint binary, buckets array<long>"

_STRIDE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """Shingles of ``words`` words, sketched in ``bands`` bands of ``rows`` bins.

    With the defaults, two sets of similarity 0.8 share no band about three times in a million.
    """

    words: int = 5
    bands: int = 32
    rows: int = 5

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hashes of each text's distinct shingles, ascending, and how many it has.

        A to Z are lower-cased. A text with too few words has them all as its one shingle.
        """
        words = split_words(pc.ascii_lower(texts))
        distinct = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary), np.uint64
        )
        # Zeros after each text keep a short text's shingle from reaching into the next text.
        owners, gap = words.owners, self.words - 1
        padded = np.zeros(len(owners) + gap * len(texts), np.uint64)
        padded[np.arange(len(owners)) + gap * owners] = distinct[words.codes]
        windows = padded[: len(padded) - gap]
        for shift in range(1, self.words):
            windows = windows * _STRIDE + padded[shift : len(padded) - gap + shift]

        counts = np.maximum(words.counts - gap, words.counts > 0)
        bounds = counts_to_offsets(counts)
        skipped = counts_to_offsets(words.counts + gap)[:-1] - bounds[:-1]
        hashes = splitmix64(windows[np.arange(bounds[-1]) + np.repeat(skipped, counts)])
        for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes), bool)
        is_new[1:] = hashes[1:] != hashes[:-1]
        is_new[bounds[:-1][counts > 0]] = True
        return hashes[is_new], np.diff(counts_to_offsets(is_new)[bounds])

    def signatures(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row of densified bin minima per set; zeros for an empty set."""
        bins = self.bands * self.rows
        in_bin = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).view(
            np.int64
        )
        cells = np.repeat(np.arange(len(sizes)) * bins, sizes) + in_bin
        smallest = np.flatnonzero(np.diff(cells, prepend=-1))  # each set ascends
        minima = np.zeros(len(sizes) * bins, np.uint64)
        filled = np.zeros(len(sizes) * bins, bool)
        minima[cells[smallest]], filled[cells[smallest]] = hashes[smallest], True

        draws = splitmix64(np.arange(1, bins * bins + 1, dtype=np.uint64) * _STRIDE)
        empty = np.flatnonzero(~filled & np.repeat(sizes > 0, bins))
        own_bin = empty % bins
        for lenders in draws.reshape(bins, bins).argsort(axis=0):
            if not len(empty):
                break
            asked = empty - own_bin + lenders[own_bin]
            found = filled[asked]
            minima[empty[found]] = minima[asked[found]]
            empty, own_bin = empty[~found], own_bin[~found]
        return minima.reshape(len(sizes), bins)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Per text: its set's size, a 128-bit fingerprint of the set, and a bucket per band."""
        hashes, sizes = self.shingles(texts)
        banded = self.signatures(hashes, sizes).reshape(
            len(sizes), self.rows, self.bands
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.rows):
            buckets = splitmix64(buckets * _STRIDE + banded[:, row])
        sets = np.split(hashes, np.cumsum(sizes)[:-1])
        starts = np.arange(len(sizes) + 1, dtype=np.int32) * self.bands
        columns = {
            "n_shingles": pa.array(sizes, pa.int64()),
            "fingerprint": pa.array(
                [xxhash.xxh3_128_digest(one.tobytes()) for one in sets]
            ),
            "buckets": pa.ListArray.from_arrays(starts, buckets.view(np.int64).ravel()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def sets(self, texts: pa.Array) -> pa.Array:
        """Per text, the list of all its shingle hashes."""
        hashes, sizes = self.shingles(texts)
        return pa.ListArray.from_arrays(
            counts_to_offsets(sizes).astype(np.int32), hashes.view(np.int64)
        )
