"""Read the corpus tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from fondsmith.sources.filesystem import is_small_file

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table for CPU-intensive text processing.

    A single file too small to be split across all cores is repartitioned to use them all.
    """
    documents = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    if is_small_file(
        spark, f"{data_dir}/documents.parquet", num_cores * _MIN_SPLIT_BYTES
    ):
        return documents.repartition(num_cores, "doc_id")
    return documents
