"""Apply edits to record documents using column expressions.

Input DataFrames have one edit (see :mod:`fondsmith.operators.edits`) and one ``record_json`` per
row. Each edit is validated against the record's structure alone, before any output is built, so
edits are atomic and a bad row cannot fail a task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.json_values import (
    JSON_ARRAY_TYPE,
    JSON_OBJECT_TYPE,
    json_object,
    json_object_omitting_nulls,
    value_at,
    set_json_members,
)
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.template import (
    ACCESS_TYPE,
    EXTENT_SLOTS,
    NOTE_TYPES,
    STANDARD_RESTRICTION,
)

EDITED_LISTS = ("extents", "dates", "notes")

_WRITTEN_TYPES = f"array{NOTE_TYPES}"


def parse_records(df: DataFrame) -> DataFrame:
    """Parse ``record_json`` into ``members`` (null if malformed) and describe its structure.

    * ``old_title``, ``extents``, ``dates``, ``notes``: the editable fields, null if missing.
    * ``lone_types``, ``absent_types``: the note types that occur exactly once and never, respectively.
    * ``has_untyped``: whether any note has no type field.
    * ``blocked``: the parts that cannot be edited. These are missing lists, and ``lone_types`` whose
      note has no first subnote or whose match is ambiguous because of an untyped note.
    """
    parsed_df = with_parsed_json(df, "record_json", "members").selectExpr(
        "*",
        "try_cast(members['title'] AS string) AS old_title",
        *(
            f"try_cast(members['{name}'] AS {JSON_ARRAY_TYPE}) AS {name}"
            for name in EDITED_LISTS
        ),
        "try_cast(members['notes'] AS array<struct<type: string>>).type AS note_types",
    )
    profiled_df = parsed_df.selectExpr(
        "*",
        f"""filter(array_intersect({_WRITTEN_TYPES}, note_types),
            type -> size(array_remove(note_types, type)) = size(note_types) - 1) AS lone_types""",
        f"array_except({_WRITTEN_TYPES}, note_types) AS absent_types",
        f"exists(notes, note -> {value_at('note', 'type')} IS NULL) AS has_untyped",
    )
    first_subnote = value_at(
        "notes[int(array_position(note_types, type)) - 1]", "subnotes[0]"
    )
    return profiled_df.selectExpr(
        "*",
        f"""concat(
            if(extents IS NULL, array('extents'), array()),
            if(dates IS NULL, array('dates'), array()),
            if(notes IS NULL, {_WRITTEN_TYPES},
               filter(lone_types, type -> has_untyped OR {first_subnote} IS NULL))
        ) AS blocked""",
    )


def check_edits(df: DataFrame) -> DataFrame:
    """Parse the records and add ``failed_step``, the first edit step that cannot be applied.

    The value is 'extents', 'dates', 'notes', 'access', 'read' (for a malformed record) or null.
    """
    return parse_records(df).selectExpr(
        "*",
        f"""CASE WHEN members IS NULL THEN 'read'
                 WHEN arrays_overlap(parts, blocked) THEN
                     CASE array_intersect(parts, blocked)[0]
                         WHEN 'extents' THEN 'extents'
                         WHEN 'dates' THEN 'dates'
                         WHEN '{ACCESS_TYPE}' THEN 'access'
                         ELSE 'notes' END
            END AS failed_step""",
    )


def _fields(struct_name: str, *names: str) -> dict[str, str]:
    return {name: f"{struct_name}.`{name}`" for name in names}


def _edited_extents() -> str:
    """Build SQL that replaces the extent at each given slot; slot 2 moves up if the list is empty."""

    def build_slot_expr(slot: int) -> str:
        fields = _fields(
            f"extent_{slot}", "number", "extent_type", "portion", "container_summary"
        )
        extent = json_object_omitting_nulls(jsonmodel_type="'extent'", **fields)
        return f"if(extent_{slot} IS NULL, slice(extents, {slot}, 1), array({extent}))"

    remaining_extents = f"slice(extents, {len(EXTENT_SLOTS) + 1}, array_size(extents))"
    return (
        f"concat({', '.join(map(build_slot_expr, EXTENT_SLOTS))}, {remaining_extents})"
    )


def _edited_dates() -> str:
    """Build SQL that replaces a record's only date, or appends if several make the target ambiguous."""
    fields = _fields("new", "expression", "begin", "end", "date_type", "label")
    date = json_object_omitting_nulls(jsonmodel_type="'date'", **fields)
    return f"""slice(
        concat(dates, transform(new_dates, new -> {date})),
        if(size(dates) > 1, 1, -1), array_size(dates) + size(new_dates))"""


# In the SQL below, ``write`` is an element of ``new_notes`` and ``note`` one of the record's notes.
_NOTE_TEXT = "coalesce(write.wording, standard_wording)"
_WRITES_ACCESS = f"write.type = '{ACCESS_TYPE}'"

# Update a note if it is the only one of its type; otherwise append a new one. An edit merged from
# multiple rows may write a type twice: the first write creates the note and the second updates it.
_UPDATES_EXISTING_NOTE = """(
    array_contains(lone_types, write.type)
    OR array_contains(absent_types, write.type) AND array_position(new_notes.type, write.type) <= at
)"""


def _new_note() -> str:
    subnote = f"struct('note_text' AS jsonmodel_type, {_NOTE_TEXT} AS content, true AS publish)"
    fields = {
        "jsonmodel_type": "'note_multipart'",
        "type": "write.type",
        "publish": "true",
        "subnotes": f"array({subnote})",
    }
    restriction = json_object_omitting_nulls(
        local_access_restriction_type="array(write.restriction)",
        **_fields("write", "begin", "end"),
    )
    access_note = json_object(**fields, rights_restriction=restriction)
    return f"if({_WRITES_ACCESS}, {access_note}, {json_object(**fields)})"


def _updated_note() -> str:
    """Build SQL that updates a note's text. Access notes always get the standard restriction type."""
    content = f"cast({_NOTE_TEXT} AS variant)"
    first_subnote = set_json_members(
        f"try_cast(subnote AS {JSON_OBJECT_TYPE})", content=content
    )
    subnotes = f"""transform({value_at("note", "subnotes", JSON_ARRAY_TYPE)},
        (subnote, place) -> if(place = 0, {first_subnote}, subnote))"""
    restriction = set_json_members(
        f"coalesce({value_at('note', 'rights_restriction', JSON_OBJECT_TYPE)}, map())",
        local_access_restriction_type=f"to_variant_object(array('{STANDARD_RESTRICTION}'))",
    )
    return set_json_members(
        f"try_cast(note AS {JSON_OBJECT_TYPE})",
        subnotes=f"to_variant_object({subnotes})",
        rights_restriction=f"if({_WRITES_ACCESS}, {restriction}, NULL)",
    )


def _edited_notes() -> str:
    type_matches = f"write.type = {value_at('note', 'type', 'string')}"
    return f"""aggregate(
        rewordings,
        concat(notes, transform(additions, write -> {_new_note()})),
        (so_far, write) -> transform(so_far, note -> if({type_matches}, {_updated_note()}, note)))"""


def apply_edits(
    parsed_df: DataFrame, standard_wording: Column, only_if: str = "failed_step IS NULL"
) -> DataFrame:
    """Apply edits to parsed records, adding these columns (null unless ``only_if`` is true):

    * ``edited_extents``, ``edited_dates``, ``edited_notes``: the lists that the edit modifies.
    * ``edited``: the whole document as a VARIANT, which ``to_json`` serialises with sorted keys.

    ``only_if`` is a SQL predicate that must exclude invalid edits. On every row, ``new_notes`` is
    also split into ``rewordings`` (updates) and ``additions`` (inserts).
    """
    planned_df = parsed_df.select(
        "*",
        standard_wording.alias("standard_wording"),
        F.expr(f"{only_if} AS applies"),
        F.expr(
            f"filter(new_notes, (write, at) -> {_UPDATES_EXISTING_NOTE}) AS rewordings"
        ),
        F.expr(
            f"filter(new_notes, (write, at) -> NOT {_UPDATES_EXISTING_NOTE}) AS additions"
        ),
    )
    has_extent_edit = "coalesce(extent_1, extent_2) IS NOT NULL"
    edited_df = planned_df.selectExpr(
        "*",
        f"if(applies AND {has_extent_edit}, {_edited_extents()}, NULL) AS edited_extents",
        f"if(applies AND size(new_dates) > 0, {_edited_dates()}, NULL) AS edited_dates",
        f"if(applies AND size(new_notes) > 0, {_edited_notes()}, NULL) AS edited_notes",
    )
    list_exprs = {name: f"to_variant_object(edited_{name})" for name in EDITED_LISTS}
    document = set_json_members(
        "members", title="cast(new_title AS variant)", **list_exprs
    )
    return edited_df.selectExpr("*", f"if(applies, {document}, NULL) AS edited")
