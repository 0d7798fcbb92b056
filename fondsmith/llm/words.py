"""Tokenize batches of texts within a task, in chunks of bounded size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20
# Per-row overhead added to the text size, which limits the row count in chunks of tiny texts.
_ROW_BYTES = 1024


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace."""

    vocabulary: list[bytes]
    codes: np.ndarray  # vocabulary index of each word, in text order
    counts: np.ndarray  # word count per text

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words and dictionary-encode them so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    return EncodedWords(
        encoded.dictionary.cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist(),
        encoded.indices.to_numpy(),
        np.bincount(text_indices, minlength=len(texts)),
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``chunk_bytes``. No text is split; nulls become empty."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff(counts_to_offsets(row_sizes)[:-1] // chunk_bytes, prepend=-1)
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start).fill_null("")


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to a text column in chunks. It must return one value per text."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch))

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in filters.
    return F.arrow_udf(map_chunks, result_type).asNondeterministic()(
        text.cast("string")
    )
