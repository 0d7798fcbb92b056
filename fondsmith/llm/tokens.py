"""Turning texts into token ids inside a task."""

from functools import cached_property

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from fondsmith.llm.words import counts_to_offsets, split_words

_WORD_CACHE_SIZE = 750_000
_WORDS_PER_CALL = 500
_PROBE_TEXT = " It's  a\tprobe,\n\n12 (été) ,\r\x0b\x0c. e.g., a.'s x.com... "


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Put a space between each ASCII letter and a full stop or comma that follows it."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    stops = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    before = data[stops - 1] | 0x20
    stops = stops[(before >= ord("a")) & (before <= ord("z"))]
    bounds = bounds - bounds[0]
    buffers = bounds + np.searchsorted(stops, bounds), np.insert(data, stops, ord(" "))
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


class TextEncoder:
    """Encodes texts with a tokenizer given as JSON, each followed by ``end_id``.

    Where the tokenizer drops white space and parts letters from punctuation, a text's ids are
    those of its words in turn, so each distinct word is encoded once and remembered. Any other
    tokenizer is given whole texts.
    """

    def __init__(self, definition: str, end_id: int, id_type: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        self.id_type = np.dtype(id_type)
        if (
            max(self.tokenizer.get_vocab_size() - 1, end_id)
            > np.iinfo(self.id_type).max
        ):
            raise ValueError(f"The tokenizer's ids do not fit into {self.id_type}")
        self.known: dict[bytes, bytes] = {}

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def works_by_word(self) -> bool:
        words = _separate_punctuation(pa.array([_PROBE_TEXT]))[0].as_py().split()
        return [token for word in words for token in self._ids(word)] == self._ids(
            _PROBE_TEXT
        )

    def _packed_ids(self, words: list[bytes]) -> list[bytes]:
        encoding = self.tokenizer.encode(
            [word.decode() for word in words],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        packed = np.array(encoding.ids, self.id_type).tobytes()
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        cuts = (counts_to_offsets(counts) * self.id_type.itemsize).tolist()
        return [packed[start:end] for start, end in zip(cuts, cuts[1:])]

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(_separate_punctuation(texts))
        if len(self.known) > _WORD_CACHE_SIZE:
            self.known.clear()
        packed = list(map(self.known.get, words.vocabulary))
        missing = [code for code, ids in enumerate(packed) if ids is None]
        for start in range(0, len(missing), _WORDS_PER_CALL):
            codes = missing[start : start + _WORDS_PER_CALL]
            new = [words.vocabulary[code] for code in codes]
            for code, word, ids in zip(codes, new, self._packed_ids(new)):
                packed[code] = self.known[word] = ids
        table = pa.array(packed, pa.large_binary())
        _, cuts, data = table.take(words.codes).buffers()
        bounds = (
            np.frombuffer(cuts, np.int64)[counts_to_offsets(words.counts)]
            // self.id_type.itemsize
        )
        return np.frombuffer(data or b"", self.id_type, bounds[-1]), np.diff(bounds)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(self._ids(text), self.id_type) for text in texts.to_pylist()
        ]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def pieces(self, texts: pa.Array, length: int) -> pa.Array:
        """Per text, its ids as a list of byte strings of ``length`` ids, the last maybe shorter."""
        ids, counts = (self._by_word if self.works_by_word else self._by_text)(texts)
        packed = np.insert(ids, np.cumsum(counts), self.end_id).tobytes()
        step = length * self.id_type.itemsize
        bounds = (counts_to_offsets(counts + 1) * self.id_type.itemsize).tolist()
        cut = [
            [packed[at : min(at + step, end)] for at in range(start, end, step)]
            for start, end in zip(bounds, bounds[1:])
        ]
        return pa.array(cut, pa.list_(pa.binary()))
