"""Cluster near-duplicate documents using MinHash LSH and a star graph of candidates per bucket.

1. Documents with identical shingle sets are deduplicated to one canonical document.
2. Each canonical document is paired only with its bucket's centre, so a bucket of n members yields
   n - 1 candidate pairs. Each pair is verified against the full shingle sets.
3. A star graph misses members that are similar to each other but not to the centre. Buckets that
   still span multiple components are therefore resolved exactly, using a prefix filter that
   generates only cross-component pairs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.llm.components import find_connected_components
from fondsmith.llm.frames import (
    nest_columns,
    stage_lookup_table,
    stored,
    unnest_columns,
)
from fondsmith.llm.minhash import SKETCH_TYPE, MinHash
from fondsmith.llm.words import map_texts
from fondsmith.operators.skew import spread
from fondsmith.operators.staging import stage_frame, stage_with_metrics


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold_pct: int
) -> Column:
    """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
    return (100 + threshold_pct) * overlap.cast("long") >= threshold_pct * (
        size_a.cast("long") + size_b
    )


def _with_component(
    df: DataFrame, node_col: str, components_df: DataFrame
) -> DataFrame:
    labelled_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return labelled_df.withColumn("component", F.coalesce("component", node_col))


def _with_canonical_ids(sketches_df: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id among documents with the same non-empty shingle set."""
    duplicates_df, _ = stage_lookup_table(
        sketches_df.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("original"), F.count("doc_id").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    canonical_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("original", "doc_id"))
    return sketches_df.join(duplicates_df, "fingerprint", "left").withColumn(
        "original", canonical_id
    )


def _build_bucket_stars(canonical_df: DataFrame) -> DataFrame:
    """Pair the ``centre`` of each ``bucket`` with every other ``member``, including both set sizes.

    The centre is the member with the most bucket collisions across all bands. It is usually the
    text from which the others were derived, and usually the same in every band.
    """
    entries_df = canonical_df.selectExpr(
        "original AS member", "n_shingles", "explode(buckets) AS bucket"
    )
    shared_buckets_df, _ = stage_lookup_table(
        entries_df.groupBy("bucket").count().filter("count > 1")
    )
    members_df = stage_frame(
        entries_df.join(shared_buckets_df, "bucket").withColumn(
            "mates", F.sum(F.col("count") - 1).over(Window.partitionBy("member"))
        )
    )
    centre = F.min(F.struct(-F.col("mates"), "member", "n_shingles")).alias("best")
    centres_df, _ = stage_lookup_table(
        members_df.groupBy("bucket")
        .agg(centre)
        .selectExpr("bucket", "best.member AS centre", "best.n_shingles AS centre_size")
    )
    return members_df.join(centres_df, "bucket").filter("member != centre")


def _verify_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return the id pairs whose full shingle sets meet the Jaccard threshold."""
    joined_df = (
        pairs_df.toDF("a", "b")
        .distinct()
        .join(
            shingles_df.selectExpr("doc_id AS a", "shingles AS one").hint("merge"), "a"
        )
        .join(
            shingles_df.selectExpr("doc_id AS b", "shingles AS other").hint("merge"),
            "b",
        )
    )
    overlap = F.size(F.array_intersect("one", "other"))
    return joined_df.filter(
        _meets_jaccard_threshold(overlap, F.size("one"), F.size("other"), threshold_pct)
    ).select("a", "b")


def _build_prefix_index(shingles_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Build an inverted index of each set's prefix shingles for cross-component prefix filtering.

    The prefix holds every shingle that could be the first match with a similar set in another
    component. Shingles unique to one component sort first, then the rest by ascending frequency.
    ``left`` counts a set's shingles from the current one onward, which bounds the overlap of sets
    whose first match is that shingle.
    """
    postings_df = shingles_df.selectExpr(
        "doc_id", "version", "component", "size(shingles) AS size", "shingles"
    ).selectExpr(
        "doc_id", "version", "component", "size", "explode(shingles) AS shingle"
    )
    shared_shingles_df, _ = stage_lookup_table(
        postings_df.groupBy("shingle")
        .agg(
            F.count("*").alias("uses"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
        .drop("mixed")
    )
    suffix_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("uses"), "shingle"
    )
    return (
        postings_df.join(shared_shingles_df, "shingle")
        .withColumn("left", F.row_number().over(suffix_window))
        .filter(
            F.col("left").cast("long") * 100
            >= F.col("size").cast("long") * threshold_pct
        )
        .select("shingle", "doc_id", "component", "size", "left")
    )


def _find_cross_group_candidates(
    prefixes_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return cross-component id pairs that share a prefix shingle and pass the positional filter.

    Each shingle's most frequent component is joined only with other components, never with itself.
    """
    top_components_df, _ = stage_lookup_table(
        prefixes_df.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max(struct(count, component)).component AS lead"),
            F.count("*").alias("n"),
        )
        .filter("n > 1")
        .drop("n")
    )
    flagged_df = prefixes_df.join(top_components_df, "shingle").selectExpr(
        "shingle",
        "component = lead AS leads",
        "struct(doc_id, component, size, `left`) AS set",
    )
    size = F.col("set.size")
    # The smaller set in a pair needs at least as much overlap as it would with an equal-sized set.
    smaller_df = flagged_df.filter(
        _meets_jaccard_threshold(F.col("set.left"), size, size, threshold_pct)
    ).selectExpr(
        "shingle",
        "set AS a",
        "explode(if(leads, array(false), array(false, true))) AS leads",
    )
    max_overlap = F.least("a.left", "b.left")
    return (
        smaller_df.join(flagged_df.withColumnRenamed("set", "b"), ["shingle", "leads"])
        .filter(
            "a.component != b.component AND (a.size, a.doc_id) < (b.size, b.doc_id)"
        )
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("a.size"), F.col("b.size"), threshold_pct
            )
        )
        .select(F.col("a.doc_id").alias("one"), F.col("b.doc_id").alias("other"))
    )


def _cluster_documents(
    texts_df: DataFrame, canonical_df: DataFrame, minhash: MinHash, threshold_pct: int
) -> DataFrame:
    """Return the ``component`` of each canonical ``node`` that is connected to a smaller id."""
    stars_df = _build_bucket_stars(canonical_df)
    candidate_ids_df, _ = stage_lookup_table(
        stars_df.selectExpr("explode(array(member, centre)) AS doc_id").distinct()
    )
    shingles_df = stage_frame(
        spread(texts_df.join(candidate_ids_df, "doc_id", "left_semi"), "doc_id")
        .distinct()
        .select(
            "doc_id",
            F.hash("text").alias("version"),  # distinguishes texts that share a doc_id
            map_texts(F.col("text"), minhash.sets, "array<long>").alias("shingles"),
        )
    )
    sizes = F.col("n_shingles"), F.col("centre_size")
    pairs_df = stars_df.filter(
        _meets_jaccard_threshold(F.least(*sizes), *sizes, threshold_pct)
    ).select("member", "centre")
    components_df = find_connected_components(
        _verify_pairs(pairs_df, shingles_df, threshold_pct)
    )

    labelled_df = _with_component(
        stars_df.select("bucket", "member"), "member", components_df
    )
    mixed_buckets_df, mixed_bucket_count = stage_lookup_table(
        labelled_df.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    if not mixed_bucket_count:
        return components_df
    unresolved_df = labelled_df.join(mixed_buckets_df, "bucket").selectExpr(
        "member AS doc_id", "component"
    )
    unresolved_df, _ = stage_lookup_table(unresolved_df.distinct())
    prefixes_df, metrics = stage_with_metrics(
        _build_prefix_index(shingles_df.join(unresolved_df, "doc_id"), threshold_pct),
        n=F.count("*"),
    )
    if not metrics["n"]:
        return components_df
    missed_pairs_df = _verify_pairs(
        _find_cross_group_candidates(prefixes_df, threshold_pct),
        shingles_df,
        threshold_pct,
    )
    return find_connected_components(components_df.union(missed_pairs_df))


def find_near_duplicate_groups(
    documents_df: DataFrame, minhash: MinHash = MinHash(), threshold_pct: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least
    ``threshold_pct`` percent. ``component_id`` is the smallest id in the connected component, and
    ``kept`` flags the document with that id. Shingles are compared by their 64-bit hashes.

    Texts are never truncated. Null, empty and blank texts have no shingles and match nothing. Rows
    that share an id each get an output row but count as one document, which matches whenever any
    of its texts does. A row with a null id matches nothing, has a null ``component_id`` and is
    kept. Other columns are ignored. Empty input gives empty output.
    """
    texts_df = documents_df.select("doc_id", "text")
    sketch = map_texts(F.col("text"), minhash.sketches, SKETCH_TYPE).alias("sketch")
    sketches_df = _with_canonical_ids(
        stored(texts_df.select("doc_id", sketch).select("doc_id", "sketch.*"))
    )
    components_df = _cluster_documents(
        texts_df,
        sketches_df.filter("doc_id = original AND n_shingles > 0"),
        minhash,
        threshold_pct,
    )
    return _with_component(sketches_df, "original", components_df).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    documents_df: DataFrame, minhash: MinHash = MinHash(), threshold_pct: int = 80
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` flags as ``kept``, with all columns.

    Rows that share a kept id are deduplicated by text.
    """
    duplicate_ids_df, metrics = stage_with_metrics(
        find_near_duplicate_groups(documents_df, minhash, threshold_pct)
        .filter("doc_id IS NOT NULL")
        .groupBy(F.col("doc_id").alias("key"))
        .agg(F.max("kept").alias("kept"), F.count("*").alias("rows"))
        .filter("NOT kept OR rows > 1"),
        repeated=F.count_if("kept"),
    )
    nested_df = nest_columns(documents_df, key=F.col("doc_id"), text=F.col("text"))
    deduplicated_df = nested_df.join(
        stage_lookup_table(duplicate_ids_df.select("key"))[0], "key", "left_anti"
    )
    if metrics["repeated"]:
        shared_id_df = nested_df.join(
            duplicate_ids_df.filter("kept"), "key", "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            shared_id_df.dropDuplicates(["key", "text"])
        )
    return unnest_columns(deduplicated_df)
