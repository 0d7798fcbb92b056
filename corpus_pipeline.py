"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All but the last return exactly the ``documents`` columns, so extra input columns are dropped.
Empty input produces empty output, texts are never truncated, and null ``lang`` and ``n_chars``
values are passed through.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.llm.credentials import redact_secrets
from fondsmith.llm.curriculum import (
    assign_positions,
    recover_positions,
    build_training_order,
)
from fondsmith.llm.near_duplicates import drop_near_duplicates
from fondsmith.llm.packing import tokenize_and_split, pack_pieces
from fondsmith.llm.quality import score_quality
from fondsmith.llm.queries import assign_round_robin_schedules, train_quality_model
from fondsmith.llm.tables import read_documents
from fondsmith.sources.outputs import Run

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Two bytes are enough because the tokenizer has fewer than 65,536 ids.
ID_BYTES = 2


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null, empty and blank texts are dropped. Duplicates get the same prediction regardless of id.
    """
    scored = score_quality(
        docs.select(*DOCUMENT_COLUMNS), train_quality_model(spark, sf_dir)
    )
    return scored.filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Identical rows are deduplicated. Rows with no words or no id are not clustered and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for modified texts. No rows are dropped."""
    redacted = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("checksum"))
    )
    is_modified = F.xxhash64("text") != F.col("checksum")
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the source mix, in training order.

    A document appears zero to three times with the same id; documents with no words are dropped.
    Null is treated as its own source, and duplicate rows count as separate documents.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    positioned = assign_positions(docs, assign_round_robin_schedules(docs))
    return build_training_order(positioned).select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, split it into pieces and assign each piece a position in a sequence.

    Within each phase, sequence ids follow the stored order of the mix. Every occurrence of a
    repeated document is packed. A null or empty text produces only the end token.
    """
    pieces = tokenize_and_split(
        recover_positions(docs), id_bytes=ID_BYTES, keep=["position"]
    )
    return pack_pieces(pieces, position=F.col("position"))


STAGES = [
    ("quality_filter", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet.

    Output goes to the session's shared directory unless ``output_dir`` is set. Rerunning with
    the same ``output_dir`` and ``run_id`` resumes after the last completed stage.
    """
    pipeline_run = Run.open(spark, output_dir, run_id)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = pipeline_run.keep(name, partial(stage, spark, docs, sf_dir))
    return docs
