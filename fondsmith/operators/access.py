"""Build the standard access note, which names the digital copies a reader should request."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.config import AccessNoteTemplate
from fondsmith.operators.parsing import with_parsed_json, with_links
from fondsmith.operators.skew import skew_join


def extract_object_titles(objects: DataFrame) -> DataFrame:
    """Return ``object_uri`` and ``title`` per digital object; malformed JSON gives a null title."""
    parsed = with_parsed_json(objects, "record_json", "object", "struct<title: string>")
    return parsed.selectExpr("uri AS object_uri", "object.title")


def explode_links(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``link`` of each parseable document, or a null link if it has none."""
    return with_links(documents, "component_id: string").selectExpr(
        "uri",
        "nullif(document.component_id, '') AS label",
        "explode_outer(links) AS link",
        *keep_cols
    )


def derive_access_subjects(
    links: DataFrame, objects: DataFrame, max_rows_per_link: int | None = None
) -> DataFrame:
    """Return ``links``, ``subject`` and ``subject_source`` per document in :func:`explode_links`.

    The subject is the linked object's title, or the range of titles if there are several. It falls
    back to the record's own label if there are no links or any linked title is missing.
    ``max_rows_per_link`` is an upper bound on rows per link, passed to :func:`skew_join`.
    """
    titles = extract_object_titles(objects).withColumnRenamed("object_uri", "link")
    linked_titles = (
        skew_join(links, titles, "link", ["uri"], "left", max_rows_per_link)
        .groupBy("uri", "label")
        .agg(
            F.expr("int(count(link)) AS links"),
            F.expr("""CASE WHEN count(title) < count(link) THEN NULL
                        WHEN count(link) = 1 THEN nullif(min(title), '')
                        ELSE min(title) || '-' || max(title) END AS linked"""),
        )
    )
    return linked_titles.selectExpr(
        "uri",
        "links",
        "coalesce(linked, label) AS subject",
        """CASE WHEN linked IS NOT NULL THEN 'linked' WHEN label IS NOT NULL THEN 'component'
                ELSE 'none' END AS subject_source""",
    )


def standard_wording(
    template: AccessNoteTemplate, subject: Column | str = "subject"
) -> Column:
    """Render the standard access note for ``subject``, which may be null."""
    rendered = F.replace(F.lit(template.with_subject), F.lit("{subject}"), subject)
    return F.coalesce(rendered, F.lit(template.without_subject))
