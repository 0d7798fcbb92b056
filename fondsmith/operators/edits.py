"""Convert sheet rows to edits: the changes each row requests, independent of the target record.

An edit has these columns:

* ``new_title``, ``extent_1`` and ``extent_2``, null where the row leaves them unchanged;
* ``new_dates`` and ``new_notes``, arrays in write order. A note with a null ``wording`` represents
  the standard access note, whose text depends on the record;
* ``parts``, the names of the lists and note types that the edit writes to, also in write order.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.template import (
    ACCESS_TYPE,
    EDITABLE_COLUMNS,
    EXTENT_SLOTS,
    NOTE_TYPE_OF,
    RESTRICTION_BEGIN,
    RESTRICTION_END,
    RESTRICTION_TYPE,
    STANDARD_FLAG,
    STANDARD_REQUESTED,
    STANDARD_RESTRICTION,
)

REQUESTS_STANDARD_NOTE = f"{STANDARD_FLAG} <=> '{STANDARD_REQUESTED}'"
DATE_IS_COMPLETE = "coalesce(date_type != '' AND date_label != '', false)"


def slot_is_complete(slot: int) -> str:
    """Build a SQL predicate checking that all required cells of an extent slot are non-empty."""
    conditions = (
        f"extent_{field}_{slot} != ''" for field in ("number", "type", "portion")
    )
    return f"coalesce({' AND '.join(conditions)}, false)"


def select_create_rows(rows: DataFrame) -> DataFrame:
    """Select rows from create sheets and add ``parent_uri``, the new record's parent."""
    creates = rows.filter(F.col("file_path").contains("create"))
    return creates.selectExpr("*", "archival_object_uri AS parent_uri")


def select_update_rows(rows: DataFrame) -> DataFrame:
    """Select rows from update sheets and add the target ``uri``, null if the cell is blank."""
    path = F.col("file_path")
    updates = rows.filter(path.contains("update") & ~path.contains("create"))
    return updates.selectExpr("*", "nullif(archival_object_uri, '') AS uri")


def _extent_struct(slot: int) -> str:
    return f"""if({slot_is_complete(slot)}, struct(
        extent_number_{slot} AS number, extent_type_{slot} AS extent_type,
        extent_portion_{slot} AS portion, extent_container_summary_{slot} AS container_summary
    ), NULL)"""


_DATES = f"""if({DATE_IS_COMPLETE}, array(struct(
    coalesce(date_expression, '') AS expression, coalesce(date_begin, '') AS `begin`,
    date_end AS `end`, date_type, date_label AS label
)), array())"""


def _note_struct(
    note_type: str,
    text: str,
    restriction: str = "NULL",
    begin: str = "NULL",
    end: str = "NULL",
) -> str:
    return (
        f"struct('{note_type}' AS type, {text} AS wording, {restriction} AS restriction, "
        f"{begin} AS `begin`, {end} AS `end`)"
    )


def _notes() -> str:
    descriptive_notes = (
        f"if({cell} IS NULL, array(), array({_note_struct(note_type, cell)}))"
        for cell, note_type in NOTE_TYPE_OF.items()
    )
    standard_note = _note_struct(ACCESS_TYPE, "NULL", f"'{STANDARD_RESTRICTION}'")
    custom_type = f"coalesce({RESTRICTION_TYPE}, '')"
    custom_note = _note_struct(
        ACCESS_TYPE, "access_restrict", custom_type, RESTRICTION_BEGIN, RESTRICTION_END
    )
    return f"""concat(
        {", ".join(descriptive_notes)},
        CASE WHEN {REQUESTS_STANDARD_NOTE} THEN array({standard_note})
             WHEN access_restrict IS NOT NULL THEN array({custom_note}) ELSE array() END
    )"""


def rows_to_edits(
    rows: DataFrame, *keep_cols: str, cells: Collection[str] = EDITABLE_COLUMNS
) -> DataFrame:
    """Convert rows to edits, retaining ``keep_cols``. Cells not in ``cells`` count as blank."""
    cell_exprs = (
        (
            f"if({name} = '', NULL, {name}) AS {name}"
            if name in cells
            else f"string(NULL) AS {name}"
        )
        for name in EDITABLE_COLUMNS
    )
    edits = rows.selectExpr(*keep_cols, *cell_exprs).selectExpr(
        *keep_cols,
        "title AS new_title",
        *(f"{_extent_struct(slot)} AS extent_{slot}" for slot in EXTENT_SLOTS),
        f"{_DATES} AS new_dates",
        f"{_notes()} AS new_notes",
    )
    return edits.selectExpr(
        "*",
        """concat(
            if(extent_1 IS NULL AND extent_2 IS NULL, array(), array('extents')),
            if(size(new_dates) = 0, array(), array('dates')),
            new_notes.type
        ) AS parts""",
    )
