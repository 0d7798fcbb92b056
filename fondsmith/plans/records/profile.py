"""Profile the observed schema of the semi-structured record documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.json_values import (
    JSON_ARRAY_TYPE,
    JSON_OBJECT_TYPE,
    json_text,
    json_type,
    parse_valid_json,
)
from fondsmith.operators.parsing import parse_readable_rows
from fondsmith.operators.staging import with_column_evaluated_once
from fondsmith.sources.catalogue import Catalogue

# Documents nested deeper than this cost more to traverse; the value does not affect results.
_TYPICAL_DEPTH = 8


def _node_sql(path: str, value: str) -> str:
    """Build SQL for a struct holding a value, its JSON type and its path."""
    return f"struct({json_type(value)} AS type, {path} AS path, {value} AS value)"


def _member_nodes_sql(path: str, members: str) -> str:
    node = _node_sql(f"{path} || '/' || member.key", "member.value")
    return f"transform(map_entries({members}), member -> {node})"


def _container_content_sql(schema: str) -> str:
    """Build SQL for an object's or array's content, parsing it if it was too deep to parse earlier."""
    parsed = parse_valid_json(json_text("node.value"), schema)
    return f"coalesce(try_cast(node.value AS {schema}), {parsed})"


def _traversal_sql(initial_state: str, max_depth: int | str, finish_sql: str) -> str:
    """Build SQL that traverses up to ``max_depth`` levels from ``initial_state``.

    ``finish_sql`` is evaluated on the final accumulator, ``walk``, which holds the current nodes in
    ``level`` and the entries from previous levels in ``seen``.
    """
    element = _node_sql("node.path || '/*'", "element")
    containers = (
        "filter(walk.level, node -> node.type = 'object' OR node.type = 'array')"
    )
    children = f"""if(node.type = 'object',
        {_member_nodes_sql("node.path", _container_content_sql(JSON_OBJECT_TYPE))},
        transform({_container_content_sql(JSON_ARRAY_TYPE)}, element -> {element}))"""
    return f"""aggregate(
        sequence(1, {max_depth}),
        {initial_state},
        (walk, step) -> if(size(walk.level) = 0, walk, struct(
            flatten(transform({containers}, node -> {children})) AS level,
            concat(walk.seen, transform(walk.level, node -> node.type || node.path)) AS seen)),
        walk -> {finish_sql})"""


def _entries_sql() -> str:
    """Build SQL that returns one string per document value: its JSON type followed by its path.

    Traversal is breadth-first. The number of opening brackets is an upper bound on depth, but even
    a no-op step copies all entries, so that bound is only used beyond ``_TYPICAL_DEPTH``.
    """
    top_level_nodes = _member_nodes_sql("''", "members")
    initial_state = (
        f"struct({top_level_nodes} AS level, cast(array() AS array<string>) AS seen)"
    )
    deep_traversal = _traversal_sql(
        "walk", r"regexp_count(record_json, r'[{\[]')", "walk.seen"
    )
    return _traversal_sql(
        initial_state,
        _TYPICAL_DEPTH,
        f"if(size(walk.level) = 0, walk.seen, {deep_traversal})",
    )


def document_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and documents for each member path and JSON type, at any depth.

    Documents are traversed map-side, so only counts are shuffled.
    """
    documents = Catalogue(spark, data_dir).for_parsing("record_document")
    document_entries = with_column_evaluated_once(
        parse_readable_rows(documents, "record_json", "members"),
        "entries",
        F.expr(_entries_sql()),
    )
    return (
        document_entries.selectExpr(
            "stack(2, false, entries, true, array_distinct(entries)) AS (once, list)"
        )
        .selectExpr("once", "explode(list) AS entry")
        .groupBy("entry")
        .agg(
            F.expr("count_if(NOT once) AS occurrences"),
            F.expr("count_if(once) AS documents"),
        )
        .selectExpr(
            "substr(entry, instr(entry, '/')) AS member_path",
            "substring_index(entry, '/', 1) AS json_type",
            "occurrences",
            "documents",
        )
    )
