"""Pre-run checks for updates that would succeed but silently lose or overwrite data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.json_values import JSON_ARRAY_TYPE, JSON_OBJECT_TYPE, value_at
from fondsmith.operators.document_cells import with_document_cells
from fondsmith.operators.edits import select_update_rows
from fondsmith.operators.fetch import fetch_records
from fondsmith.operators.outcomes import ROW_KEY, find_conflicts
from fondsmith.operators.parsing import with_parsed_json
from fondsmith.operators.skew import skew_join
from fondsmith.operators.staging import stage_frame
from fondsmith.operators.versions import get_latest_feed_documents
from fondsmith.plans.editing.previews import preview_edits
from fondsmith.sources.catalogue import Catalogue
from fondsmith.template import (
    ACCESS_COLUMNS,
    DATE_COLUMNS,
    EDITABLE_COLUMNS,
    EXTENT_FIELDS,
    EXTENT_SLOTS,
    LINK_COLUMNS,
    NOTE_TYPE_OF,
    NOTE_TYPES,
    STANDARD_FLAG,
)

# Cells in a group are written together, so they can only be skipped as a group.
CELL_GROUPS = {
    "title": ("title",),
    **{
        f"extent_{slot}": tuple(f"{name}_{slot}" for name in EXTENT_FIELDS)
        for slot in EXTENT_SLOTS
    },
    "date": DATE_COLUMNS,
    **{name: (name,) for name in NOTE_TYPE_OF},
    "access": (STANDARD_FLAG, *ACCESS_COLUMNS),
}

_RESTRICTION_TYPES_PATH = "rights_restriction.local_access_restriction_type"


def update_unchanged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update rows, setting cell groups that match the stored record to null.

    Sheets are exported as reports, so most populated cells are unedited. Writing them back has side
    effects: it drops the other fields of extents and dates, appends concatenated values as new
    entries and resets restriction types. ``unchanged`` lists the cell groups that were set to null.
    Rows without a parseable record are excluded.
    """
    catalogue = Catalogue(spark, data_dir)
    rows = select_update_rows(catalogue.table("template_row"))
    fetched = fetch_records(rows, catalogue.table("record_document"))
    joined = with_document_cells(skew_join(rows, fetched, "uri", ROW_KEY))

    def unchanged_group_sql(group: str, columns: tuple[str, ...]) -> str:
        all_equal = " AND ".join(
            f"coalesce({c}, '') = coalesce(cells.{c}, '')" for c in columns
        )
        return f"if(concat_ws('', {', '.join(columns)}) != '' AND {all_equal}, '{group}', NULL)"

    group_by_column = {
        c: group for group, columns in CELL_GROUPS.items() for c in columns
    }
    unchanged_sql = ", ".join(
        unchanged_group_sql(*item) for item in CELL_GROUPS.items()
    )
    return joined.selectExpr("*", f"array({unchanged_sql}) AS repeated").selectExpr(
        "row_id",
        "file_path",
        *LINK_COLUMNS,
        *(
            f"if(array_contains(repeated, '{group_by_column[c]}'), NULL, {c}) AS {c}"
            for c in EDITABLE_COLUMNS
        ),
        "array_join(repeated, ',') AS unchanged",
    )


def _dropped_members_sql(name: str) -> str:
    """Build SQL that lists the JSON fields dropped when elements of array ``name`` are replaced."""
    old = f"try_cast(get({name}, at) AS {JSON_OBJECT_TYPE})"
    new = f"try_cast(new AS {JSON_OBJECT_TYPE})"
    return f"""flatten(transform(coalesce(edited_{name}, array()), (new, at) -> transform(
        filter(map_entries(coalesce({old}, map())), old -> NOT map_contains_key({new}, old.key)),
        old -> struct('/{name}/' || at || '/' || old.key AS member_path,
                      try_cast(old.value AS string) AS lost_value))))"""


def _dropped_restrictions_sql() -> str:
    """Build SQL that lists the restriction types dropped when notes are edited."""

    def types_sql(note: str) -> str:
        return f"coalesce({value_at(note, _RESTRICTION_TYPES_PATH, 'array<string>')}, array())"

    return f"""flatten(transform(coalesce(edited_notes, array()), (new, at) -> transform(
        array_except({types_sql("get(notes, at)")}, {types_sql("new")}),
        old -> struct('/notes/' || at || '/{_RESTRICTION_TYPES_PATH.replace(".", "/")}' AS member_path,
                      old AS lost_value))))"""


def update_lost_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that each update row would drop without a replacement.

    Extents and dates are overwritten in full, so any field whose template cell is missing or blank
    is lost. Editing the text of an access note overwrites its restriction types.
    """
    dropped_sql = ", ".join(
        [*map(_dropped_members_sql, ("extents", "dates")), _dropped_restrictions_sql()]
    )
    previews = preview_edits(Catalogue(spark, data_dir))
    return previews.selectExpr(
        "row_id", "uri", f"inline(concat({dropped_sql}))"
    ).filter("lost_value != ''")


def _part_json_sql(members_col: str, part: str) -> str:
    if part not in NOTE_TYPES:
        return f"coalesce(to_json({members_col}['{part}']), 'null')"
    notes_sql = (
        f"coalesce(try_cast({members_col}['notes'] AS {JSON_ARRAY_TYPE}), array())"
    )
    return f"to_json(filter({notes_sql}, note -> {value_at('note', 'type', 'string')} = '{part}'))"


def update_conflict_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each conflicting row edits the same record part as the concurrent change.

    The parts are the title, the extents, the dates and the notes of each type. ``verdict`` is
    'separate' if a retry preserves the concurrent change, 'overlap' if the conflict needs manual
    resolution, and 'deleted' or 'unreadable' if the record was deleted or can no longer be parsed.
    """
    catalogue = Catalogue(spark, data_dir)
    rows = select_update_rows(catalogue.table("template_row"))
    changes = catalogue.table("record_change")
    conflicts = stage_frame(
        find_conflicts(rows, catalogue.table("record_document"), changes).selectExpr(
            "row_id",
            "uri",
            "members AS fetched",
            "if(new_title IS NULL, parts, array_prepend(parts, 'title')) AS ours",
        )
    )
    changed_sql = ", ".join(
        f"if({_part_json_sql('fetched', part)} != {_part_json_sql('newest', part)}, '{part}', NULL)"
        for part in ("title", "extents", "dates", *NOTE_TYPES)
    )
    joined = conflicts.join(get_latest_feed_documents(changes, conflicts), "uri")
    return (
        with_parsed_json(
            joined, "if(change_kind = 'delete', NULL, record_json)", "newest"
        )
        .selectExpr(
            "*",
            f"if(newest IS NULL, NULL, array_compact(array({changed_sql}))) AS theirs",
        )
        .selectExpr(
            "row_id",
            "uri",
            "change_id",
            """CASE WHEN change_kind = 'delete' THEN 'deleted' WHEN theirs IS NULL THEN 'unreadable'
                    WHEN arrays_overlap(ours, theirs) THEN 'overlap'
                    ELSE 'separate' END AS verdict""",
            "array_join(ours, ',') AS row_parts",
            "array_join(theirs, ',') AS changed_parts",
        )
    )
