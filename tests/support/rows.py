"""Factory helpers for hand-written test rows."""

import csv
import io
import json
from datetime import timedelta

from fondsmith.template import TEMPLATE_COLUMNS
from tests.support.odd_catalogue import START

SAMPLE_DATE = {"date_begin": "1990", "date_type": "single", "date_label": "creation"}


def uri(number: int) -> str:
    return f"/repositories/12/archival_objects/{number}"


def note(note_type: str | None, note_text: str = "old", **fields) -> dict:
    return {"type": note_type, "subnotes": [{"content": note_text}], **fields}


def note_row(note_id: int, content: dict, owner: int | None = None) -> dict:
    return {"id": note_id, "archival_object_id": owner, "notes": json.dumps(content)}


def document(number: int, **fields) -> dict:
    record = {"extents": [], "dates": [], "notes": [], **fields}
    return {"uri": uri(number), "lock_version": 0, "record_json": json.dumps(record)}


def sheet_row(row_id: int, record_id: int, mode: str = "update", **cells) -> dict:
    row = {"row_id": row_id, "file_path": f"{mode}.csv", "submitted_at": START}
    return row | {"archival_object_uri": uri(record_id), **cells}


def slot(number: int, size: str) -> dict:
    cells = {"number": size, "type": "files", "portion": "part"}
    return {f"extent_{field}_{number}": cell for field, cell in cells.items()}


def change_row(
    change_id: int, record_id: int, offset_minutes: float = 0, **overrides
) -> dict:
    """Build a save event from a synthetic account, with arrival time ordered by change ID."""
    return {
        "change_id": change_id,
        "uri": uri(record_id),
        "lock_version": change_id,
        "change_kind": "save",
        "editor": "ash",
        "changed_at": START + timedelta(minutes=offset_minutes),
        "received_at": START + timedelta(days=change_id),
        "record_json": "{}",
    } | overrides


def sheet_bytes(*rows: dict) -> bytes:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, TEMPLATE_COLUMNS, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode("latin-1")
