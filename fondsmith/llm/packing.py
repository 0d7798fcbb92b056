"""Pack tokenised documents into training sequences with little padding.

Only documents longer than a sequence are split. A cutting-stock linear program over the histogram
of piece lengths determines how many sequences use each pattern of lengths. Pieces of each length
are then ranked and assigned round-robin to the patterns' slots. The program's size is independent
of the corpus size, and pieces are never collected to the driver. A curriculum is packed one phase
at a time to preserve its order.
"""

import os
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.llm.cutting_stock import solve_cutting_stock
from fondsmith.llm.frames import (
    nest_columns,
    stored,
    with_shuffled_prefix_sum,
    unnest_columns,
)
from fondsmith.llm.tokens import TextEncoder
from fondsmith.llm.words import iter_text_chunks

SEQUENCE_LENGTH = 2048
END_ID = 1
# Lengths are rounded up into this many classes, each one a constraint in the linear program.
LENGTH_CLASSES = 512
PHASES = 8

# Larger text chunks have a lower fraction of distinct words.
_CHUNK_BYTES = 4 << 20


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    *,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    id_bytes: int = 4,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id``, and split into pieces that fit in a sequence.

    Each piece has ``doc_id``, ``start`` (its token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian unsigned integers of ``id_bytes`` bytes each).

    A null or empty text produces one piece containing ``end_id``. Texts are never truncated. Rows
    are split independently, so duplicate rows produce duplicate pieces and null ids pass through.
    Other columns are preserved only if listed in ``keep`` and not named like an output column.
    Empty input returns no rows.
    """
    path = Path(tokenizer_path or default_tokenizer_path())
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_encoder = cache(
            lambda: TextEncoder(tokenizer_json.value, end_id, f"<u{id_bytes}")
        )
        for batch in batches:
            for texts in iter_text_chunks(batch, _CHUNK_BYTES):
                yield get_encoder().pieces(texts, sequence_length)

    pieces = F.arrow_udf(encode, "array<binary>").asNondeterministic()(
        F.col("text").cast("string")
    )
    num_full = "bigint(size(pieces) - 1)"
    last_len = f"length(element_at(pieces, -1)) div {id_bytes}"
    exploded = (
        documents.select(F.struct("doc_id", *keep).alias("row"), pieces.alias("pieces"))
        .selectExpr(
            "row",
            f"{num_full} * {sequence_length} + {last_len} AS doc_tokens",
            "pieces",
        )
        .selectExpr("row", "doc_tokens", "posexplode(pieces) AS (number, ids)")
        .withColumn("start", F.col("number").cast("long") * sequence_length)
        .withColumn("length", F.expr(f"length(ids) div {id_bytes}"))
    )
    return unnest_columns(exploded, "start", "length", "doc_tokens", "ids")


def _places(histograms: dict[int, dict[int, int]], capacity: int) -> pa.Table:
    """Return the range of piece ranks for each pattern and ``queue`` (phase and length class)."""
    columns = ("queue", "first_rank", "end_rank", "sequences", "first_sequence")
    rows, next_sequence = [], 0
    for phase, histogram in sorted(histograms.items()):
        assigned = Counter()
        for pattern, uses in solve_cutting_stock(histogram, capacity):
            for size, count in pattern.items():
                start, assigned[size] = assigned[size], assigned[size] + count * uses
                rows.append(
                    (
                        phase * capacity + size,
                        start,
                        assigned[size],
                        uses,
                        next_sequence,
                    )
                )
            next_sequence += uses
    schema = pa.schema((name, pa.int64()) for name in columns)
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def _phase_index(position: Column | None, phases: int) -> Column:
    if position is None:
        return F.lit(0)
    # least() skips nulls, and NaN compares greater than any number.
    return F.floor(F.greatest(F.least(position * phases, F.lit(phases - 1)), F.lit(0)))


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    *,
    position: Column | None = None,
    phases: int = PHASES,
) -> DataFrame:
    """Assign each document piece a ``sequence_id`` and ``offset``, both 0-based with no gaps.

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_length``; any other
    length raises ``ValueError``. Pieces of equal length are ranked by a hash of these columns, and
    duplicate pieces each get their own slot. Empty input returns no rows. Other columns are
    preserved unless they share a name with an output column.

    ``position`` is a piece's relative position in training, from 0 to 1. If given, that range is
    split into equal ``phases``: no sequence mixes phases, and later phases get higher ids.
    Out-of-range positions are clamped, and null or NaN positions go to the last phase.
    """
    if phases < 1:
        raise ValueError("There must be at least one phase")
    class_width = -(-sequence_length // LENGTH_CLASSES)
    capacity = sequence_length // class_width
    pieces = stored(pieces)
    size = F.least(
        F.expr(f"(length + {class_width - 1}) div {class_width}"), F.lit(capacity)
    )
    nested = nest_columns(
        pieces,
        identity=F.xxhash64("doc_id", "start"),
        length=F.col("length"),
        phase=_phase_index(position, phases),
        size=F.when(F.col("length").between(1, sequence_length), size),
    )
    histograms = defaultdict(dict)
    for phase, length_class, count in nested.groupBy("phase", "size").count().collect():
        if length_class is None:
            raise ValueError(f"Every piece needs a length from 1 to {sequence_length}")
        histograms[phase][length_class] = count
    rank_ranges = pieces.sparkSession.createDataFrame(_places(histograms, capacity))

    keyed_pieces = nested.withColumn("queue", F.col("phase") * capacity + F.col("size"))
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("size"), "before"
    )
    packed = (
        with_shuffled_prefix_sum(
            keyed_pieces, "queue", F.lit(1), ["identity", "length"]
        )
        .join(
            F.broadcast(rank_ranges), "queue"
        )  # Only a few patterns per phase and length class
        .filter("before >= first_rank AND before < end_rank")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (before - first_rank) % sequences")
        )
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )
    return unnest_columns(packed, "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
    id_bytes: int = 4,
) -> DataFrame:
    """Combine packed pieces into one row per sequence, with padded ``ids`` and unpadded ``length``.

    ``pieces`` lists the ``offset``, ``length``, ``doc_id`` and ``start`` of each piece, so a
    trainer can build attention masks and position ids.
    """
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(id_bytes, "little"))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(token_ids, F.lit(sequence_length * id_bytes), padding).alias("ids"),
            "length",
            F.transform("parts", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )
