"""Fetch the catalogue documents required by a set of update rows.

The snapshot is by far the largest table, so it is scanned once and later steps use the extract.
Rows are counted per target first, so even a heavily referenced record contributes one join key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.operators.access import derive_access_subjects, explode_links
from fondsmith.operators.edits import REQUESTS_STANDARD_NOTE
from fondsmith.operators.narrowing import KeySet, stage_with_key_filter
from fondsmith.operators.skew import join_repartitioned


def count_fetches(rows: DataFrame) -> DataFrame:
    """Count the total rows and the standard access note requests per ``uri``."""
    return rows.groupBy("uri").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.expr(REQUESTS_STANDARD_NOTE)).alias("standard_fetches"),
    )


def fetch_records(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Fetch the documents referenced by ``rows``, with the counts from :func:`count_fetches`."""
    return KeySet.of(count_fetches(rows)).attach(documents)


def with_documents(rows: DataFrame, documents: DataFrame) -> DataFrame:
    """Left-join documents to rows that are unique by ``uri``.

    Spark cannot broadcast the left side of a left join, so the documents are filtered by key first.
    """
    rows, key_filter = stage_with_key_filter(rows, F.col("uri"))
    return join_repartitioned(rows, key_filter(documents), ["uri"], "left")


def _filter_needing_subject(records: DataFrame) -> DataFrame:
    return records.filter("standard_fetches > 0")


def get_required_links(records: DataFrame) -> DataFrame:
    """Run :func:`explode_links` on records that need a subject, keeping ``standard_fetches``."""
    return explode_links(_filter_needing_subject(records), "standard_fetches")


def count_object_fetches(links: DataFrame) -> DataFrame:
    """Return ``uri`` and ``fetches`` for each digital object in :func:`get_required_links`.

    Records without a link are counted under a null ``uri``.
    """
    per_object = links.groupBy(F.col("link").alias("uri"))
    return per_object.agg(F.sum("standard_fetches").alias("fetches"))


def fetch_objects(records: DataFrame, objects: DataFrame) -> DataFrame:
    """Fetch the digital objects the records need, with counts from :func:`count_object_fetches`."""
    return KeySet.of(count_object_fetches(get_required_links(records))).attach(objects)


def with_subjects(
    records: DataFrame,
    objects: DataFrame,
    links: DataFrame | None = None,
    max_rows_per_link: int | None = None,
) -> DataFrame:
    """Add the ``subject`` of the standard access note to the fetched records that need one.

    The result is repartitioned across all tasks, ready for editing. If the output of
    :func:`get_required_links` is already staged, pass it as ``links`` to avoid parsing again.
    """
    links = get_required_links(records) if links is None else links
    subjects = derive_access_subjects(links, objects, max_rows_per_link)
    return join_repartitioned(
        records, subjects.select("uri", "subject"), ["uri"], "left"
    )
