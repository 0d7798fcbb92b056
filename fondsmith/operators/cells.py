"""Aggregate a record's dates, extents and notes into template cells.

Every aggregation returns one row per ``archival_object_id``, so joining the results to records
never fans out. Regardless of a record's child count, only values needed by its cells are collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fondsmith.functions.text import join_or_null, null_to_empty
from fondsmith.operators.parsing import (
    contains_any_marker,
    filter_notes_by_type,
    parse_notes,
)
from fondsmith.operators.terms import with_terms
from fondsmith.template import (
    ACCESS_COLUMNS,
    ACCESS_TYPE,
    DATE_COLUMNS,
    EXTENT_FIELDS,
    EXTENT_SLOTS,
    NOTE_TYPE_OF,
    TEMPLATE_COLUMNS,
)

RECORD_KEY = "archival_object_id"
SEPARATOR = "; "
ACCESS_SEPARATOR = ","

NOTE_COLUMNS = tuple(name for name in TEMPLATE_COLUMNS if name in NOTE_TYPE_OF)

# Substrings the report matches in a note's raw text to infer its type.
TEXT_MARKERS = {
    "scopecontent": "scopecontent",
    "arrangement": '"type":"arrangement"',
    "processinfo": "processinfo",
    "otherfindaid": "otherfindaid",
    "accessrestrict": "accessrestrict",
}


def filter_record_children(children: DataFrame) -> DataFrame:
    """Drop child rows that do not belong to a record."""
    return children.filter(F.isnotnull(RECORD_KEY))


def filter_existing_records(cells: DataFrame, records: DataFrame) -> DataFrame:
    return cells.join(
        records.selectExpr(f"id AS {RECORD_KEY}"), RECORD_KEY, "left_semi"
    )


def build_date_cells(dates: DataFrame, terms: DataFrame) -> DataFrame:
    """Build the five date cells, each listing its distinct values with nulls as empty strings."""
    enriched = with_terms(
        filter_record_children(dates),
        terms,
        date_type="date_type_id",
        date_label="label_id",
    )
    return enriched.groupBy(RECORD_KEY).agg(
        *(
            F.array_join(
                F.sort_array(F.collect_set(null_to_empty(name))), SEPARATOR
            ).alias(name)
            for name in DATE_COLUMNS
        )
    )


def collect_leading_extents(extents: DataFrame, terms: DataFrame) -> DataFrame:
    """Collect each record's extents that can fill a slot into the array ``leading``, in id order.

    Keeping the first two of each pattern of null fields retains both the first two extents and
    the first two values of every field. Spark applies the limit before the shuffle.
    """
    enriched = with_terms(
        filter_record_children(extents).withColumnRenamed(
            "container_summary", "extent_container_summary"
        ),
        terms,
        extent_type="extent_type_id",
        extent_portion="portion_id",
    )
    null_pattern_window = Window.partitionBy(
        RECORD_KEY, *map(F.isnull, EXTENT_FIELDS)
    ).orderBy("id")
    return (
        enriched.withColumn("place", F.row_number().over(null_pattern_window))
        .filter(F.col("place") <= len(EXTENT_SLOTS))
        .groupBy(RECORD_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("id", *EXTENT_FIELDS))).alias(
                "leading"
            )
        )
    )


def build_aligned_slots() -> dict[str, Column]:
    """Build extent cells from :func:`collect_leading_extents`, with one whole extent per slot."""
    return {
        f"{field}_{slot}": F.get(f"leading.{field}", slot - 1)
        for slot in EXTENT_SLOTS
        for field in EXTENT_FIELDS
    }


def build_text_slots() -> dict[str, Column]:
    """Build extent cells from :func:`collect_leading_extents` by joining and splitting each field.

    Nulls are dropped, shifting later values to earlier slots. A value containing the separator
    overflows into the next slot.
    """
    split_values = {
        field: F.split(
            join_or_null(F.array_compact(f"leading.{field}"), SEPARATOR), SEPARATOR
        )
        for field in EXTENT_FIELDS
    }
    return {
        f"{field}_{slot}": F.get(split_values[field], slot - 1)
        for slot in EXTENT_SLOTS
        for field in EXTENT_FIELDS
    }


def build_extent_cells(
    extents: DataFrame, terms: DataFrame, *, by_text: bool
) -> DataFrame:
    """Build the eight extent cells."""
    slots = build_text_slots() if by_text else build_aligned_slots()
    return collect_leading_extents(extents, terms).withColumns(slots).drop("leading")


def _matches_note_type(note_type: str, by_text: bool) -> str:
    if by_text:
        return f"contains(notes, '{TEXT_MARKERS[note_type]}')"
    return f"note_type = '{note_type}'"


def _joined(array_expr: str, separator: str) -> Column:
    return join_or_null(F.expr(array_expr), separator)


def collect_note_texts(*, by_text: bool) -> Column:
    """Aggregate parsed notes into sorted distinct texts, flagged with their target cells."""
    conditions = {
        name: _matches_note_type(NOTE_TYPE_OF[name], by_text) for name in NOTE_COLUMNS
    }
    flags = ", ".join(
        f"{condition} AS {name}" for name, condition in conditions.items()
    )
    should_collect = f"wording IS NOT NULL AND ({' OR '.join(conditions.values())})"
    return F.expr(
        f"sort_array(collect_set(if({should_collect}, struct(wording, {flags}), NULL)))"
    )


def descriptive_cells(wordings: str) -> dict[str, Column]:
    """Build the four descriptive cells from a column produced by :func:`collect_note_texts`."""
    return {
        name: _joined(
            f"array_distinct(filter({wordings}, entry -> entry.{name}).wording)",
            SEPARATOR,
        )
        for name in NOTE_COLUMNS
    }


def access_fields(text: str, types: str, begin: str, end: str) -> str:
    """Build the SQL select list that maps one access note to the access columns."""
    values = (text, f"""translate(array_join({types}, ', '), '[]"', '')""", begin, end)
    return ", ".join(map("{} AS {}".format, values, ACCESS_COLUMNS))


def _collect_access_notes(by_text: bool) -> Column:
    fields = ("wording", "restriction_types", "restriction_begin", "restriction_end")
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in fields)
    should_collect = f"{_matches_note_type(ACCESS_TYPE, by_text)} AND ({has_value})"
    entry = f"struct(id, {access_fields(*fields)})"
    return F.expr(f"sort_array(collect_list(if({should_collect}, {entry}, NULL)))")


def build_access_cells(notes_col: str) -> dict[str, Column]:
    """Build the four access cells from an array of access note structs."""
    return {
        name: _joined(f"array_compact({notes_col}.{name})", ACCESS_SEPARATOR)
        for name in ACCESS_COLUMNS
    }


def build_note_cells(
    notes: DataFrame, note_types: Sequence[str], *, by_text: bool
) -> DataFrame:
    """Build note and access cells in one pass for records with a note of the given types.

    Descriptive cells list distinct texts; access cells list every value, in note order. With
    ``by_text`` a note's type is inferred from its raw text, so a note that mentions another type
    also appears in that type's cell. Otherwise the declared type is used.
    """
    if by_text:
        markers = [TEXT_MARKERS[note_type] for note_type in note_types]
        matching_notes = parse_notes(
            filter_record_children(notes).filter(contains_any_marker(markers))
        )
    else:
        matching_notes = filter_notes_by_type(
            filter_record_children(notes), *note_types
        )
    aggregated = matching_notes.groupBy(RECORD_KEY).agg(
        collect_note_texts(by_text=by_text).alias("wordings"),
        _collect_access_notes(by_text).alias("access"),
    )
    cells = descriptive_cells("wordings") | build_access_cells("access")
    return aggregated.withColumns(cells).drop("wordings", "access")
