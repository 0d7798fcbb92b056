import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fondsmith.llm.cutting_stock import solve_cutting_stock
from fondsmith.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fondsmith.llm.queries import packed_pieces
from fondsmith.llm.tokens import TextEncoder
from tests.llm.support import (
    documents,
    edge_case_rows,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def encode_texts(path: str, texts: list) -> list[list[int]]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def test_sample_pieces_have_no_gaps_or_overlaps(spark, corpus, tokenizer_dir):
    input_rows = read_sample_rows(corpus, "documents")
    encoded_texts = encode_texts(
        f"{tokenizer_dir}/word_bpe_49k.json", [row["text"] for row in input_rows]
    )
    tokens_by_doc = {
        row["doc_id"]: np.array(ids, "<u4")
        for row, ids in zip(input_rows, encoded_texts)
    }
    pieces = packed_pieces(spark, corpus).collect()
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_offsets[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        doc_offsets[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : doc_offsets[piece.doc_id]]
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    assert sequence_lengths.total() >= 0.985 * 2048 * len(sequence_lengths)


def test_edge_case_rows_round_trip(spark, tokenizer_dir):
    rows = [(doc_id, text and text[:60_000]) for doc_id, text, _ in edge_case_rows()]
    pieces_df = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)),
        sequence_length=1001,
        id_bytes=2,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df), 1001)
    actual = Counter()
    for sequence in assemble_sequences(packed_df, 1001, pad_id=7, id_bytes=2).collect():
        ids = np.frombuffer(sequence.ids, "<u2").tolist()
        assert ids[sequence.length :] == [7] * (1001 - sequence.length)
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id, start, tuple(ids[offset : offset + length])] += 1
    encoded_texts = encode_texts(
        f"{tokenizer_dir}/word_bpe_49k.json", [text for _, text in rows]
    )
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 1001]))
        for (doc_id, _), ids in zip(rows, encoded_texts)
        for start in range(0, len(ids), 1001)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    with open(path, encoding="utf-8") as file:
        encoder = TextEncoder(file.read(), 1, "<u4")
    edge_case_texts = [
        "ΟΔΟΣ İ e \u0301 e\u0301",
        "a<|endoftext|>b 's it's",
        "\u00a0 \u2003x\x1c\x85",
        "",
        "1 22",
    ]
    for texts in (edge_case_texts, [""], ["\u00a0"], edge_case_texts):
        pieces = encoder.pieces(pa.array(texts), 3).to_pylist()
        ids = [
            np.frombuffer(b"".join(doc_pieces), "<u4").tolist() for doc_pieces in pieces
        ]
        assert ids == encode_texts(path, texts)


def test_column_generation_outperforms_first_fit_decreasing():
    """First-fit decreasing needs 11,000 bins for these sizes."""
    plan = solve_cutting_stock({51: 6000, 27: 6000, 26: 6000, 23: 12000}, 100)
    assert sum(num_bins for _, num_bins in plan) == 9000


@settings(deadline=None, database=None, max_examples=60)
@given(
    strategies.dictionaries(strategies.integers(1, 40), strategies.integers(1, 10**11))
)
def test_plan_covers_any_histogram_exactly(histogram):
    packed_counts = defaultdict(int)
    for pattern, num_bins in solve_cutting_stock(histogram, 40):
        assert sum(size * count for size, count in pattern.items()) <= 40
        for size, count in pattern.items():
            packed_counts[size] += count * num_bins
    assert packed_counts == histogram


def test_sequences_are_ordered_by_training_phase(spark):
    edge_cases = {
        -1: (-3.0, 0),
        -2: (1.0, 3),
        -3: (math.inf, 3),
        -4: (math.nan, 3),
        -5: (None, 3),
    }
    schedule = {n: (n / 800, n // 200) for n in range(800)} | edge_cases
    rows = [(n, 0, n * 7 % 40 + 1, position) for n, (position, _) in schedule.items()]
    pieces_df = table(spark, rows, "doc_id long, start long, length long, phase double")
    packed_rows = pack_pieces(
        pieces_df, 64, position=F.col("phase"), phases=4
    ).collect()
    phases = defaultdict(set)
    sequence_lengths = Counter()
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        phases[piece.sequence_id].add(schedule[piece.doc_id][1])
    phase_order = [
        phase
        for sequence_id in range(len(sequence_lengths))
        for phase in phases[sequence_id]
    ]
    assert sorted(piece.doc_id for piece in packed_rows) == sorted(schedule)
    assert phase_order == sorted(phase_order) and len(phase_order) == len(
        sequence_lengths
    )
    assert max(
        sequence_lengths.values()
    ) <= 64 and sequence_lengths.total() >= 0.97 * 64 * len(sequence_lengths)


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            table(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )


def test_empty_table(spark, tokenizer_dir):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(documents(spark, [])))
        ).collect()
        == []
    )
