"""Build template cells directly from a record's JSON document.

Follows the same rules as the table aggregations with ``by_text=False``, without a join or shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.text import join_or_null, null_string
from fondsmith.operators import cells
from fondsmith.operators.parsing import RECORD_SCHEMA, parse_readable_rows
from fondsmith.template import (
    ACCESS_TYPE,
    DATE_COLUMNS,
    EDITABLE_COLUMNS,
    NOTE_TYPE_OF,
    STANDARD_FLAG,
)

_NOTE_TEXT = "get(note.subnotes, 0).content"


def _normalize_lists(parsed: DataFrame) -> DataFrame:
    """Reshape the document's arrays to match the output of the table aggregations."""
    flags = ", ".join(
        f"note.type = '{note_type}' AS {name}"
        for name, note_type in NOTE_TYPE_OF.items()
    )
    restriction_fields = (
        f"note.rights_restriction.{name}"
        for name in ("local_access_restriction_type", "begin", "end")
    )
    return parsed.selectExpr(
        "*",
        """transform(document.extents, extent -> struct(
            extent.number AS extent_number, extent.extent_type AS extent_type,
            extent.portion AS extent_portion, extent.container_summary AS extent_container_summary
        )) AS leading""",
        """transform(document.dates, date -> struct(
            coalesce(date.expression, '') AS date_expression,
            coalesce(date.begin, '') AS date_begin, coalesce(date.end, '') AS date_end,
            coalesce(date.date_type, '') AS date_type, coalesce(date.label, '') AS date_label
        )) AS dates""",
        f"""sort_array(transform(
            filter(document.notes, note -> {_NOTE_TEXT} IS NOT NULL),
            note -> struct({_NOTE_TEXT} AS wording, {flags}))) AS wordings""",
        f"""transform(
            filter(document.notes, note -> note.type = '{ACCESS_TYPE}'),
            note -> struct({cells.access_fields(_NOTE_TEXT, *restriction_fields)})) AS access""",
    )


def with_document_cells(documents: DataFrame) -> DataFrame:
    """Add the parsed ``document`` and a struct of editable ``cells``, dropping unparseable rows."""
    date_cells = {
        name: join_or_null(
            F.sort_array(F.array_distinct(f"dates.{name}")), cells.SEPARATOR
        )
        for name in DATE_COLUMNS
    }
    values = {
        "title": F.col("document.title"),
        STANDARD_FLAG: null_string(),
        **cells.build_aligned_slots(),
        **date_cells,
        **cells.descriptive_cells("wordings"),
        **cells.build_access_cells("access"),
    }
    cells_struct = F.struct(*(values[name].alias(name) for name in EDITABLE_COLUMNS))
    parsed = parse_readable_rows(documents, "record_json", "document", RECORD_SCHEMA)
    return _normalize_lists(parsed).select(
        *documents.columns, "document", cells_struct.alias("cells")
    )
