"""Audit the links between records and digital objects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.operators.access import extract_object_titles
from fondsmith.operators.components import connected_components
from fondsmith.operators.parsing import with_links
from fondsmith.operators.skew import join_summary, collect_salts, with_salt
from fondsmith.operators.staging import stage_frame
from fondsmith.sources.catalogue import Catalogue


def digital_object_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usage per digital object or link target, flagging dangling, unused or untitled ones."""
    catalogue = Catalogue(spark, data_dir)
    # Flag duplicate links within each document's row to avoid a distinct count.
    links = (
        with_links(catalogue.for_parsing("record_document"))
        .selectExpr("resource_uri", "sort_array(links) AS links")
        .selectExpr(
            "resource_uri",
            """inline(transform(links, (link, at) ->
                struct(link AS object_uri, link <=> get(links, at - 1) AS is_repeat)))""",
        )
    )
    usage = (
        links.groupBy("object_uri", "resource_uri")
        .agg(F.count("*").alias("links"), F.expr("count_if(NOT is_repeat) AS records"))
        .groupBy("object_uri")
        .agg(
            F.sum("links").alias("links"),
            F.sum("records").alias("records"),
            F.count("resource_uri").alias("resources"),
        )
    )
    objects = extract_object_titles(catalogue.table("digital_object")).selectExpr(
        "*", "true AS is_known"
    )
    return objects.join(usage, "object_uri", "full").selectExpr(
        "object_uri",
        """CASE WHEN is_known IS NULL THEN 'dangling' WHEN links IS NULL THEN 'unused'
                WHEN title != '' THEN 'ok' ELSE 'untitled' END AS status""",
        "title",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("links", "records", "resources")
        ),
    )


def shared_object_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records connected directly or transitively by shared digital objects.

    Only objects are graph nodes: each record adds edges from its first object to its other ones.
    An object linked from many records therefore adds no edges by itself.
    """
    documents = with_links(Catalogue(spark, data_dir).for_parsing("record_document"))
    records = stage_frame(
        documents.filter("size(links) > 0").selectExpr(
            "uri", "array_min(links) AS node", "links"
        )
    )
    edges = records.selectExpr("node AS `left`", "explode(links) AS `right`")
    components = connected_components(edges)
    labelled = records.join(components, "node", "left")
    members = with_salt(
        labelled.selectExpr("uri", "coalesce(label, node) AS label"), "uri"
    )
    groups = (
        members.groupBy("label")
        .agg(
            F.min("uri").alias("group_uri"),
            F.count("*").alias("group_records"),
            collect_salts(),
        )
        .join(components.groupBy("label").count(), "label", "left")
    )
    return join_summary(members, groups, ["label"]).selectExpr(
        "uri", "group_uri", "group_records", "coalesce(count, 1) AS group_objects"
    )
