"""Cluster records by topic, so that related material can be enhanced in one sheet."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fondsmith.functions.text import words
from fondsmith.operators.cells import RECORD_KEY, filter_existing_records
from fondsmith.operators.parsing import filter_notes_by_type
from fondsmith.operators.skew import spread
from fondsmith.operators.staging import stage_frame, stage_with_metrics
from fondsmith.sources.catalogue import Catalogue
from fondsmith.template import SCOPE_TYPE

TERMS_PER_TOPIC = 5

# Domain stop words: storage media, file formats and material types describe form, not subject.
FORM_WORDS = """
    box card cartridge computer disc disk drive file files flash floppy folder hard laptop media
    memory optical tape
    csv doc docx eml htm html jpg mov pdf rtf tif txt wav xls xlsx xml zip
    clippings contracts correspondence databases diaries drafts email interviews itineraries ledgers
    letters minutes newsletters notes pages papers photographs posters press proofs proposals
    recordings records reports rosters sketches slides speeches spreadsheets web
"""

# Feature hashing covers the whole vocabulary while keeping the model size fixed.
_NUM_FEATURES = 1 << 14
# Words that occur in all records, or in very few, do not help clustering. They still get a small
# weight so that records containing only such words are assigned a topic.
_MIN_WORD_FREQUENCY = 4
_MIN_WEIGHT = 0.01
_SEED = 7


def _tokenize_records(catalogue: Catalogue, stop_words: list[str]) -> DataFrame:
    """Tokenize each record's title and scope notes into ``words``, sorted for reproducibility."""
    records = catalogue.for_parsing("archival_object")
    notes = filter_notes_by_type(catalogue.for_parsing("record_note"), SCOPE_TYPE)
    texts = records.selectExpr(
        f"id AS {RECORD_KEY}", "title AS text", "true AS in_title"
    ).unionByName(
        filter_existing_records(
            notes.selectExpr(RECORD_KEY, "wording AS text", "false AS in_title"),
            catalogue.table("archival_object"),
        )
    )
    filtered_words = F.array_except(words("text"), words(F.lit(" ".join(stop_words))))
    tokens = spread(
        texts.select(RECORD_KEY, F.explode(filtered_words).alias("word")), RECORD_KEY
    )
    return (
        tokens.groupBy(RECORD_KEY)
        .agg(F.collect_set("word").alias("words"))
        .sortWithinPartitions(RECORD_KEY)
    )


def _assign_topics(tokenized: DataFrame, topics: int) -> DataFrame:
    """Add ``topic_id`` using spherical k-means on IDF-weighted features."""
    hashed = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_NUM_FEATURES
    ).transform(tokenized)
    idf_weights = (
        IDF(inputCol="counts", minDocFreq=_MIN_WORD_FREQUENCY).fit(hashed).idf.toArray()
    )
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(idf_weights + _MIN_WEIGHT),
        inputCol="counts",
        outputCol="features",
    )
    vectors = stage_frame(scaler.transform(hashed).drop("counts"))
    kmeans = KMeans(k=topics, distanceMeasure="cosine", maxIter=8, seed=_SEED)
    assignments = kmeans.fit(vectors).transform(vectors)
    return assignments.selectExpr(RECORD_KEY, "words", "prediction AS topic_id")


def _get_top_topic_terms(assignments: DataFrame) -> DataFrame:
    """Return each topic's top terms: those frequent within the topic and rare outside it."""
    rank_window = Window.partitionBy("topic_id").orderBy(F.desc("weight"), "word")
    return (
        assignments.selectExpr("topic_id", "explode(words) AS word")
        .groupBy("topic_id", "word")
        .count()
        .selectExpr(
            "*", "count / sum(count) OVER (PARTITION BY word) * count AS weight"
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= TERMS_PER_TOPIC)
        .groupBy("topic_id")
        .agg(
            F.expr("sort_array(collect_list(struct(place, word))).word AS topic_words")
        )
    )


def scope_note_topics(
    spark: SparkSession,
    data_dir: str,
    *,
    topics: int = 50,
    form_words: str = FORM_WORDS,
) -> DataFrame:
    """Assign each record a ``topic_id`` and that topic's most distinctive ``topic_terms``.

    Uses all words in a record's title and scope notes except English stop words and
    ``form_words``. The topic is null only for records with no remaining words. ``record_terms``
    holds the topic terms that occur in the record itself.
    """
    catalogue = Catalogue(spark, data_dir)
    records = catalogue.table("archival_object").selectExpr(f"id AS {RECORD_KEY}")
    stop_words = [
        *filter(str.isalpha, StopWordsRemover.loadDefaultStopWords("english")),
        form_words,
    ]
    tokenized, metrics = stage_with_metrics(
        _tokenize_records(catalogue, stop_words), records=F.count("*")
    )
    if not metrics["records"]:
        null_term_exprs = (
            "string(NULL) AS topic_terms",
            "string(NULL) AS record_terms",
        )
        return records.selectExpr("*", "int(NULL) AS topic_id", *null_term_exprs)

    assignments = stage_frame(_assign_topics(tokenized, topics))
    record_topics = assignments.join(
        F.broadcast(_get_top_topic_terms(assignments)), "topic_id"
    ).selectExpr(
        RECORD_KEY,
        "topic_id",
        "array_join(topic_words, ', ') AS topic_terms",
        "array_join(array_intersect(topic_words, words), ', ') AS record_terms",
    )
    return records.join(record_topics, RECORD_KEY, "left")
