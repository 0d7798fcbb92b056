"""Document quality classification using similarity-weighted k-nearest neighbours.

Texts are converted to hashed term-frequency vectors and projected into a small latent semantic
space using a truncated SVD of the labelled sample. The sample's latent vectors are broadcast, so
every document is compared with all of them in blocks, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.words import EncodedWords, map_texts, splitmix64, split_words

WORD_TERMS = 512
SHAPE_TERMS = 256
LENGTH_TERMS = 24
PHRASE_LENGTHS = (1, 2, 4, 8)
NUM_TERMS = WORD_TERMS + SHAPE_TERMS + LENGTH_TERMS + 2 * len(PHRASE_LENGTHS)
ACCEPT_THRESHOLD = 0.3
# Any two texts share many terms, so votes are weighted by a high power of the cosine similarity.
VOTE_POWER = 16

_MODEL_FIELDS = ["basis", "references", "labels"]
_PRODUCTS_PER_BLOCK = 1 << 20
# Similarities this close are ties; they differ only because of floating-point summation order.
_TIE_TOLERANCE = 1e-9
_WORD_SHAPE_TABLE = bytes.maketrans(
    bytes(
        [
            *range(ord("A"), ord("Z") + 1),
            *range(ord("a"), ord("z") + 1),
            *range(128, 256),
        ]
    )
    + b"0123456789",
    b"A" * 26 + b"a" * (26 + 128) + b"0" * 10,
)


def _to_word_shapes(words: bytes) -> bytes:
    """Map each word to its word shape, e.g. ``Hello!!`` and ``Stop!`` both become ``Aa!``."""
    char_classes = np.frombuffer(words.translate(_WORD_SHAPE_TABLE), np.uint8)
    return char_classes[
        np.diff(char_classes, prepend=np.uint8(ord(" "))) != 0
    ].tobytes()


def _hash_words(words: bytes) -> np.ndarray:
    return np.fromiter(map(crc32, words.split()), np.int64)


def _count_repeated_phrases(
    words: EncodedWords, text_ids: np.ndarray
) -> list[np.ndarray]:
    """Count the new and repeated n-grams in each text, for each phrase length."""
    num_texts, counts = len(words.counts), []
    text_id_bits = np.uint64(num_texts.bit_length())
    word_hashes = np.fromiter(
        map(crc32, words.vocabulary), np.uint64, len(words.vocabulary)
    )
    ngram_hashes = splitmix64(word_hashes + np.uint64(1))[words.codes]
    for length in PHRASE_LENGTHS:
        if half := length // 2:
            ngram_hashes = splitmix64(
                ngram_hashes[:-half] * np.uint64(3) + ngram_hashes[half:]
            )
        start_text_ids = text_ids[: len(ngram_hashes)]
        same_text = start_text_ids == text_ids[length - 1 :]
        keys = np.sort(
            ((ngram_hashes << text_id_bits) | start_text_ids.view(np.uint64))[same_text]
        )
        repeat_text_ids = keys[1:][keys[1:] == keys[:-1]] % (
            np.uint64(1) << text_id_bits
        )
        repeat_counts = np.bincount(repeat_text_ids.view(np.int64), minlength=num_texts)
        counts += [words.counts - repeat_counts, repeat_counts]
    return counts


def compute_term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one vector per text, holding ``sqrt(term count / word count)`` for each term.

    Terms cover words, word shapes, word lengths, and new and repeated n-grams within the text.
    The square root keeps the most frequent words from dominating.
    """
    words = split_words(texts)
    text_ids = words.owners
    joined_vocab = b" ".join(words.vocabulary)
    word_lengths = np.fromiter(
        map(len, words.vocabulary), np.int64, len(words.vocabulary)
    )

    def count_terms(terms: np.ndarray, num_bins: int) -> np.ndarray:
        indices = text_ids * num_bins + (terms % num_bins)[words.codes]
        return np.bincount(indices, minlength=len(texts) * num_bins).reshape(
            len(texts), num_bins
        )

    counts = np.column_stack(
        [
            count_terms(_hash_words(joined_vocab.lower()), WORD_TERMS),
            count_terms(_hash_words(_to_word_shapes(joined_vocab)), SHAPE_TERMS),
            count_terms(np.minimum(word_lengths, LENGTH_TERMS), LENGTH_TERMS),
            *_count_repeated_phrases(words, text_ids),
        ]
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass(frozen=True)
class QualityModel:
    basis: np.ndarray  # Shape: (terms, latent dimensions)
    references: np.ndarray  # L2-normalised latent vectors of the labelled documents
    labels: np.ndarray
    neighbours: int

    def vote(self, latent: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of each unit vector's nearest references."""
        similarities = latent @ self.references.T
        kth = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.partition(similarities, kth, axis=1)[:, kth, None]
        rows, cols = np.divmod(
            np.flatnonzero(similarities >= cutoff - _TIE_TOLERANCE), len(self.labels)
        )
        weights = np.maximum(similarities[rows, cols], _TIE_TOLERANCE) ** VOTE_POWER
        return np.bincount(rows, weights * self.labels[cols]) / np.bincount(
            rows, weights
        )

    def scores(self, texts: pa.Array) -> pa.Array:
        terms = compute_term_vectors(texts)
        nonempty_rows = np.flatnonzero(terms.any(axis=1))
        latent = _normalize_rows(terms @ self.basis)
        scores = np.zeros(len(texts))
        block_size = max(_PRODUCTS_PER_BLOCK // max(len(self.labels), 1), 1)
        for start in range(0, len(nonempty_rows), block_size):
            block = nonempty_rows[start : start + block_size]
            scores[block] = self.vote(latent[block]) if len(self.labels) else 0.5
        return pa.array(scores.round(9))


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _compute_term_arrays(texts: pa.Array) -> pa.Array:
    return _to_list_array(compute_term_vectors(texts).astype(np.float32))


def _compute_truncated_svd(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Yield the sample's top singular vectors, latent vectors and labels as one flattened row."""
    if batches := list(batches):
        examples = pa.Table.from_batches(batches).sort_by("doc_id")
        terms = (
            examples["terms"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NUM_TERMS)
        )
        has_words = terms.any(axis=1)
        terms = terms[has_words].astype(np.float64)
        eigenvalues, eigenvectors = np.linalg.eigh(terms.T @ terms)
        basis = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:]
        arrays = (
            basis,
            _normalize_rows(terms @ basis),
            examples["label"].to_numpy()[has_words],
        )
        yield pa.record_batch(
            [_to_list_array(arr.ravel()[None]) for arr in arrays], _MODEL_FIELDS
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 8192,
    dimensions: int = 32,
    neighbours: int = 7,
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 0 or 1) and the matching full texts.

    At most ``sample_size`` labelled documents are sampled by id hash. This bounds both the input
    to the single SVD task (``NUM_TERMS`` floats per document) and the broadcast size.

    Null labels, labels with no matching document, and texts without words are ignored. Multiple
    labels for one id are averaged. If an id has multiple texts, the last in sort order is used.
    """
    sample = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_size)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .withColumn(
            "terms", map_texts(F.col("text"), _compute_term_arrays, "array<float>")
        )
    )
    schema = ", ".join(f"`{name}` array<double>" for name in _MODEL_FIELDS)
    compute_svd = partial(_compute_truncated_svd, dimensions=dimensions)
    fitted = (
        examples.drop("text").repartition(1).mapInArrow(compute_svd, schema).toArrow()
    )
    basis, references, targets = (
        column.combine_chunks().flatten().to_numpy() for column in fitted
    )
    rank = len(basis) // NUM_TERMS
    return QualityModel(
        basis.reshape(NUM_TERMS, rank),
        references.reshape(len(targets), rank),
        targets,
        neighbours,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full, untruncated ``text``, so duplicate rows get the same score.
    All references tied with the k-th neighbour vote. Null, empty or blank texts score 0; a model
    with no examples scores all other texts 0.5. Empty input returns no rows. Other columns are
    preserved unless they share a name with an output column.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        return QualityModel(**broadcast_model.value).scores(texts)

    scored = documents.withColumn(
        "score", map_texts(F.col("text"), score_texts, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
