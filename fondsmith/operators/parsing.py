"""Parse JSON string columns into typed columns.

A value is readable if the entire string is a single JSON object. Each job's schema lists only the
fields it needs, and the parser skips the rest.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.json_values import (
    JSON_OBJECT_TYPE,
    unwrap_envelope,
    parse_enveloped,
)
from fondsmith.operators.staging import with_column_evaluated_once

NOTE_SCHEMA = """struct<
    type: string,
    subnotes: array<struct<content: string>>,
    rights_restriction: struct<
        begin: string, end: string, local_access_restriction_type: array<string>>>"""

RECORD_SCHEMA = """struct<
    title: string, level: string,
    repository: struct<ref: string>, resource: struct<ref: string>, parent: struct<ref: string>,
    extents: array<struct<
        number: string, portion: string, extent_type: string, container_summary: string>>,
    dates: array<struct<
        expression: string, begin: string, end: string, date_type: string, label: string>>,
    notes: array<struct<
        type: string,
        subnotes: array<struct<jsonmodel_type: string, content: string>>,
        rights_restriction: struct<
            begin: string, end: string, local_access_restriction_type: array<string>>>>,
    instances: array<struct<instance_type: string, digital_object: struct<ref: string>>>>"""

_INSTANCES = "instances: array<struct<digital_object: struct<ref: string>>>"


def with_parsed_json(
    df: DataFrame, json_expr: str, output_column: str, schema: str = JSON_OBJECT_TYPE
) -> DataFrame:
    """Parse the JSON in SQL expression ``json_expr`` into ``output_column``, null if unreadable."""
    enveloped_df = with_column_evaluated_once(
        df, output_column, F.expr(parse_enveloped(json_expr, schema))
    )
    return enveloped_df.withColumn(
        output_column, F.expr(unwrap_envelope(output_column))
    )


def parse_readable_rows(
    df: DataFrame, json_expr: str, output_column: str, schema: str = JSON_OBJECT_TYPE
) -> DataFrame:
    """Like :func:`with_parsed_json`, but drop rows that fail to parse."""
    return with_parsed_json(df, json_expr, output_column, schema).filter(
        F.isnotnull(output_column)
    )


def parse_notes(notes: DataFrame) -> DataFrame:
    """Add each note's type, text and restriction; ``is_readable`` flags whether parsing succeeded."""
    return with_parsed_json(notes, "notes", "note", NOTE_SCHEMA).selectExpr(
        "* EXCEPT (note)",
        "note IS NOT NULL AS is_readable",
        "note.type AS note_type",
        "array_size(note.subnotes) AS subnotes",
        "get(note.subnotes, 0).content AS wording",
        "note.rights_restriction.local_access_restriction_type AS restriction_types",
        "note.rights_restriction.begin AS restriction_begin",
        "note.rights_restriction.end AS restriction_end",
    )


def contains_any_marker(markers: Sequence[str]) -> Column:
    """Return whether a note's raw JSON contains any of the marker substrings."""
    raw_json = F.col("notes")
    return reduce(or_, (raw_json.contains(marker) for marker in markers))


def may_have_note_type(note_types: Sequence[str]) -> Column:
    """Build a cheap pre-filter to avoid parsing: a type appears verbatim in the JSON unless escaped."""
    return contains_any_marker([*note_types, "\\u"])


def filter_notes_by_type(notes: DataFrame, *note_types: str) -> DataFrame:
    """Return the parsed notes whose type is in ``note_types``."""
    candidates = notes.filter(may_have_note_type(note_types))
    return parse_notes(candidates).filter(F.col("note_type").isin(*note_types))


def with_links(documents: DataFrame, *extra_fields: str) -> DataFrame:
    """Return readable documents with ``links``, their digital object URIs, including duplicates.

    ``extra_fields``, given as ``"name: type"``, are parsed into ``document`` in the same pass.
    """
    schema = f"struct<{', '.join([_INSTANCES, *extra_fields])}>"
    links = F.expr(
        "coalesce(array_compact(document.instances.digital_object.ref), array())"
    )
    return parse_readable_rows(documents, "record_json", "document", schema).withColumn(
        "links", links
    )
