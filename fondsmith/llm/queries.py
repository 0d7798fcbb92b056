"""Jobs that run the corpus operators with production parameters on the tables in a directory.

Each job returns a compact summary of its operator's output, with checksums in place of texts.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.llm.credentials import STRONG_KINDS, find_secrets
from fondsmith.llm.curriculum import assign_positions, build_training_order
from fondsmith.llm.frames import word_count
from fondsmith.llm.inner_products import top_inner_products
from fondsmith.llm.minhash import MinHash
from fondsmith.llm.near_duplicates import find_near_duplicate_groups
from fondsmith.llm.neighbours import nearest_neighbours
from fondsmith.llm.packing import tokenize_and_split, pack_pieces
from fondsmith.llm.quality import QualityModel, fit_quality_model, score_quality
from fondsmith.llm.sharding import assign_shards, record_size
from fondsmith.llm.tables import read_documents, read_table
from fondsmith.llm.url_filter import ALLOW, BLOCK, evaluate_url_rules
from fondsmith.operators.numbering import with_row_number
from fondsmith.operators.staging import stage_frame

SHARDS = 40
QUERY_ID_STEP = 100

# Source weights at the start, middle and end of training. The schedules integrate to 1, 2 and 3:
# the lowest-weighted sources ramp down and the highest-weighted ramp up.
SCHEDULES = ([1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [2.5, 3.0, 3.5])

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 40 contiguous shards of similar byte size."""
    text = F.coalesce("text", F.lit(""))
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        record_size(text).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return assign_shards(stage_frame(doc_sizes), SHARDS, F.col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, holding out 20% of them."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out from training."""
    scored = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of ``STRONG_KINDS`` secrets, plus all spans found."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def assign_round_robin_schedules(documents: DataFrame) -> DataFrame:
    """Assign ``SCHEDULES`` to sources round-robin, in code-point order with nulls last."""
    sources = stage_frame(documents.select("source").distinct())
    ranked = with_row_number(sources, "number", order=[F.asc_nulls_last("source")])
    schedule_index = ((F.col("number") - 1) % len(SCHEDULES)).cast("int")
    return ranked.select(
        "source", F.array(*map(F.lit, SCHEDULES))[schedule_index].alias("weights")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by first use."""
    doc_sizes = stage_frame(
        read_documents(spark, data_dir).select(
            "doc_id", "source", word_count(F.col("text")).alias("size")
        )
    )
    positions = assign_positions(
        doc_sizes, assign_round_robin_schedules(doc_sizes), size=F.col("size")
    )
    first_uses = build_training_order(positions, keep_unused=True).filter(
        "coalesce(epoch, 0) = 0"
    )
    return first_uses.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "position AS first_position",
    )


def _select_query_vectors(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 inner products of every 100th vector with all other vectors."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_inner_products(_select_query_vectors(embeddings), embeddings)


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of every 100th vector, using the LSH index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(_select_query_vectors(embeddings), embeddings)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    pieces = tokenize_and_split(read_documents(spark, data_dir))
    return pack_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allows each page, accounting for aliases of blocked pages."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("verdict", "host", "path")
    return evaluate_url_rules(read_table(spark, data_dir, "pages"), rules)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir), MinHash(words=4))
