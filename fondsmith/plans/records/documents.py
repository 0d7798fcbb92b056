"""Convert between normalised tables and nested documents."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.json_values import JSON_ARRAY_TYPE, json_text, value_at
from fondsmith.functions.uris import record_uri
from fondsmith.operators.cells import RECORD_KEY, filter_record_children
from fondsmith.operators.parsing import parse_notes, with_parsed_json
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.terms import with_terms
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run, named_output

# Struct fields are listed alphabetically; their order determines the JSON key order.
_EXTENT_STRUCT = """struct(
    container_summary, extent_type, 'extent' AS jsonmodel_type, extent_number AS number, portion)"""
_DATE_STRUCT = """struct(
    date_begin AS `begin`, date_type, date_end AS `end`, date_expression AS expression,
    'date' AS jsonmodel_type, label)"""
_RECORD_STRUCT = """struct(
    component_id, coalesce(dates, array()) AS dates, coalesce(extents, array()) AS extents,
    'archival_object' AS jsonmodel_type, level, coalesce(notes, array()) AS notes, title, uri)"""
_IGNORE_NULLS_OPTIONS = "map('ignoreNullFields', 'true')"


@dataclass(frozen=True)
class ListLayout:
    """JSON path and type of each child table column, plus the two columns used in summaries."""

    columns: Mapping[str, tuple[str, str]]
    element_type: str
    main_value: str


def _string_columns(*names: str) -> dict[str, tuple[str, str]]:
    return {name: (name, "string") for name in names}


LIST_LAYOUTS = {
    "extents": ListLayout(
        _string_columns(
            "jsonmodel_type", "number", "portion", "extent_type", "container_summary"
        ),
        element_type="extent_type",
        main_value="number",
    ),
    "dates": ListLayout(
        _string_columns(
            "jsonmodel_type", "expression", "begin", "end", "date_type", "label"
        ),
        element_type="date_type",
        main_value="begin",
    ),
    "notes": ListLayout(
        {
            **_string_columns("jsonmodel_type", "type"),
            "publish": ("publish", "boolean"),
            "wording": ("subnotes[0].content", "string"),
            "subnotes": (
                "subnotes",
                "array<struct<jsonmodel_type: string, content: string, publish: boolean>>",
            ),
            "rights_restriction": (
                "rights_restriction",
                "struct<begin: string, end: string, local_access_restriction_type: array<string>>",
            ),
        },
        element_type="type",
        main_value="wording",
    ),
    "instances": ListLayout(
        {
            **_string_columns("instance_type"),
            "digital_object_ref": ("digital_object.ref", "string"),
        },
        element_type="instance_type",
        main_value="digital_object_ref",
    ),
}


def note_table_parse(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Store all notes in typed columns, and quarantine the missing and malformed ones."""
    run = Run.open(spark, output_dir, run_id)
    parsed = parse_notes(
        Catalogue(spark, data_dir).for_parsing("record_note")
    ).selectExpr(
        "id AS note_id",
        RECORD_KEY,
        "if(is_readable, 'ok', if(notes IS NULL, 'missing', 'unreadable')) AS status",
        "note_type",
        "if(is_readable, coalesce(subnotes, 0), NULL) AS subnotes",
        "wording",
        "array_join(restriction_types, ', ') AS restriction_types",
        "restriction_begin",
        "restriction_end",
        "if(is_readable, NULL, notes) AS raw_text",
    )
    stored = run.keep("parsed_notes", parsed)
    run.keep(
        "quarantine",
        stored.filter("status != 'ok'").select(
            "note_id", RECORD_KEY, "status", "raw_text"
        ),
    )
    return stored.drop("raw_text")


def _collect_children(
    children: DataFrame, element_sql: str, name: str, *extra_aggs: str
) -> DataFrame:
    """Collect each record's non-null elements in id order as array ``name``, plus ``extra_aggs``."""
    entries = "collect_list(if(element IS NULL, NULL, struct(id, element)))"
    id_comparator = "(one, other) -> if(one.id < other.id, -1, int(one.id > other.id))"
    return (
        filter_record_children(children)
        .selectExpr(RECORD_KEY, "id", f"{element_sql} AS element")
        .groupBy(F.col(RECORD_KEY).alias("id"))
        .agg(
            F.expr(f"array_sort({entries}, {id_comparator}).element AS {name}"),
            *map(F.expr, extra_aggs),
        )
    )


def documents_from_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build a nested document for each record from the tables and write them as JSON Lines.

    Malformed notes cannot be embedded; they are counted in ``skipped_notes``.
    """
    catalogue = Catalogue(spark, data_dir)
    terms = catalogue.terms()

    def read_with_terms(table: str, **id_columns: str) -> DataFrame:
        return with_terms(catalogue.table(table), terms, **id_columns)

    extents = read_with_terms(
        "record_extent", extent_type="extent_type_id", portion="portion_id"
    )
    dates = read_with_terms("record_date", date_type="date_type_id", label="label_id")
    notes = with_parsed_json(catalogue.for_parsing("record_note"), "notes", "members")
    skipped_count_sql = "count_if(element IS NULL) AS skipped_notes"
    documents = stage_frame(
        read_with_terms("archival_object", level="level_id")
        .join(_collect_children(extents, _EXTENT_STRUCT, "extents"), "id", "left")
        .join(_collect_children(dates, _DATE_STRUCT, "dates"), "id", "left")
        .join(
            _collect_children(
                notes, "to_variant_object(members)", "notes", skipped_count_sql
            ),
            "id",
            "left",
        )
        .withColumn("uri", record_uri())
        .selectExpr(
            "uri",
            "coalesce(skipped_notes, 0) AS skipped_notes",
            f"{json_text(_RECORD_STRUCT, _IGNORE_NULLS_OPTIONS)} AS record_json",
        )
    )
    output = named_output(spark, output_dir, "documents")
    output.publish(documents.select("record_json"), file_format="text")
    return documents


def _build_child_table(document_lists: DataFrame, list_name: str) -> DataFrame:
    column_exprs = (
        f"{value_at('element', path, data_type)} AS `{column}`"
        for column, (path, data_type) in LIST_LAYOUTS[list_name].columns.items()
    )
    return document_lists.selectExpr(
        "uri", f"posexplode({list_name}) AS (element_no, element)"
    ).selectExpr(
        "uri", "element_no", *column_exprs, f"{json_text('element')} AS element_json"
    )


def documents_to_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Unnest the documents into one child table per list, and return the union of their rows.

    ``element_json`` preserves each full element, so the lists can be rebuilt. Malformed documents
    are quarantined.
    """
    run = Run.open(spark, output_dir, run_id)
    schema = (
        f"struct<{', '.join(f'{name}: {JSON_ARRAY_TYPE}' for name in LIST_LAYOUTS)}>"
    )
    documents = Catalogue(spark, data_dir).for_parsing("record_document")
    document_lists = stage_frame(
        with_parsed_json(documents, "record_json", "lists", schema).selectExpr(
            "uri", "lists.*", "if(lists IS NULL, record_json, NULL) AS raw_text"
        )
    )
    stored_tables = run.keep_all(
        **{name: _build_child_table(document_lists, name) for name in LIST_LAYOUTS},
        quarantine=document_lists.filter("raw_text IS NOT NULL").select(
            "uri", "raw_text"
        ),
    )
    summary_dfs = (
        stored_tables[name].selectExpr(
            "uri",
            f"'{name}' AS list_name",
            "element_no",
            f"`{layout.element_type}` AS element_type",
            f"`{layout.main_value}` AS main_value",
            "element_json",
        )
        for name, layout in LIST_LAYOUTS.items()
    )
    return reduce(DataFrame.unionByName, summary_dfs)
