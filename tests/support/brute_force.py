"""Row-by-row reference implementations of the jobs that cannot be expressed in SQL."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from fondsmith.template import NOTE_TYPE_OF, TEMPLATE_COLUMNS
from tests.support.tables import Tables

FRAGILE_RESTRICTION = {"local_access_restriction_type": ["RestrictedFragileSpecColl"]}


class StepFailed(Exception):
    """Raised when an edit step cannot be applied to a record. The argument is the step name."""


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def compact(value) -> str | None:
    if value is None:
        return None
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def get_nested(value, *path):
    for key in path:
        value = (
            dict(enumerate(value)) if isinstance(value, list) else value or {}
        ).get(key)
    return value


def get_links(document: dict) -> list[str]:
    refs = (
        get_nested(instance, "digital_object", "ref")
        for instance in document.get("instances") or []
    )
    return [ref for ref in refs if ref is not None]


def get_mode(row: dict) -> str | None:
    return next(
        (mode for mode in ("create", "update") if mode in row["file_path"]), None
    )


def _drop_empty_values(**fields) -> dict:
    return {name: value for name, value in fields.items() if value}


def _list_to_edit(document: dict, field: str, step: str) -> list:
    if document.get(field) is None:
        raise StepFailed(step)
    return list(document[field])


def get_filled_slots(row: dict) -> dict[int, dict]:
    slots = {}
    for slot in (1, 2):
        required_fields = {
            "number": row[f"extent_number_{slot}"],
            "extent_type": row[f"extent_type_{slot}"],
            "portion": row[f"extent_portion_{slot}"],
        }
        if all(required_fields.values()):
            summary = _drop_empty_values(
                container_summary=row[f"extent_container_summary_{slot}"]
            )
            slots[slot] = {"jsonmodel_type": "extent", **required_fields, **summary}
    return slots


def write_extents(document: dict, row: dict) -> dict:
    for slot, extent in get_filled_slots(row).items():
        extents = _list_to_edit(document, "extents", "extents")
        extents[slot - 1 : slot] = [extent]
        document = document | {"extents": extents}
    return document


def write_date(document: dict, row: dict) -> dict:
    if not (row["date_type"] and row["date_label"]):
        return document
    dates = _list_to_edit(document, "dates", "dates")
    date = {
        name: row[f"date_{name}"] or "" for name in ("expression", "begin", "label")
    }
    date |= _drop_empty_values(
        jsonmodel_type="date", date_type=row["date_type"], end=row["date_end"]
    )
    return document | {"dates": [*(dates if len(dates) > 1 else []), date]}


def _write_note(
    document: dict, note_type: str, text: str, restriction: dict | None = None
) -> dict:
    step = "access" if restriction else "notes"
    notes = _list_to_edit(document, "notes", step)
    match [idx for idx, note in enumerate(notes) if note.get("type") == note_type]:
        case [idx] if notes[idx].get("subnotes") and all(
            "type" in note for note in notes
        ):
            first, *rest = notes[idx]["subnotes"]
            merged_restriction = (
                restriction
                and (notes[idx].get("rights_restriction") or {}) | FRAGILE_RESTRICTION
            )
            subnotes = [first | {"content": text}, *rest]
            notes[idx] = notes[idx] | _drop_empty_values(
                subnotes=subnotes, rights_restriction=merged_restriction
            )
        case [_]:
            raise StepFailed(step)
        case _:
            subnote = _drop_empty_values(
                jsonmodel_type="note_text", content=text, publish=True
            )
            note = _drop_empty_values(
                jsonmodel_type="note_multipart", type=note_type, publish=True
            )
            notes.append(
                note
                | _drop_empty_values(subnotes=[subnote], rights_restriction=restriction)
            )
    return document | {"notes": notes}


def write_notes(document: dict, row: dict) -> dict:
    for column, note_type in NOTE_TYPE_OF.items():
        if row[column]:
            document = _write_note(document, note_type, row[column])
    return document


def get_access_note_mode(row: dict) -> str:
    if row["use_standard_access_note"] == "Y":
        return "standard"
    return "custom" if row["access_restrict"] else "none"


@dataclass(frozen=True)
class Editor:
    """Applies sheet rows to the documents of one catalogue."""

    tables: Tables

    @cached_property
    def stored(self) -> dict[str, dict]:
        return self.tables.by_uri("record_document")

    @cached_property
    def documents(self) -> dict[str, dict]:
        """Documents that parse as JSON objects, keyed by URI."""
        parsed = (
            (uri, parse_json_object(row["record_json"]))
            for uri, row in self.stored.items()
        )
        return {uri: document for uri, document in parsed if document is not None}

    @cached_property
    def objects(self) -> dict[str, dict]:
        return self.tables.by_uri("digital_object")

    @cached_property
    def newest_change(self) -> dict[str, dict]:
        changes = self.tables.rows("record_change")
        changes.sort(key=lambda change: (change["lock_version"], change["change_id"]))
        return {change["uri"]: change for change in changes}

    def rows(self, mode: str) -> list[dict]:
        rows = (
            row for row in self.tables.rows("template_row") if get_mode(row) == mode
        )
        return sorted(rows, key=lambda row: row["row_id"])

    def pairs(self) -> Iterator[tuple[dict, dict]]:
        """Yield (row, document) for each update row that references a parseable document."""
        for row in self.rows("update"):
            if row["archival_object_uri"] in self.documents:
                yield row, self.documents[row["archival_object_uri"]]

    def subject(self, document: dict) -> str | None:
        titles = [
            get_nested(
                parse_json_object(get_nested(self.objects, link, "record_json")),
                "title",
            )
            for link in get_links(document)
        ]
        title_range = (
            []
            if None in titles
            else titles if len(titles) < 2 else [min(titles), max(titles)]
        )
        return "-".join(title_range) or document.get("component_id") or None

    def write_access(self, document: dict, row: dict) -> dict:
        match get_access_note_mode(row):
            case "standard":
                subject = self.subject(document)
                copy = f"copy of {subject}" if subject else "copy"
                text = f"Originals are closed. Request a {copy} at the desk."
                return _write_note(
                    document, "accessrestrict", text, FRAGILE_RESTRICTION
                )
            case "custom":
                restriction = _drop_empty_values(
                    local_access_restriction_type=[
                        row["machine_actionable_restriction_type"] or ""
                    ],
                    begin=row["timebound_restriction_begin_date"],
                    end=row["timebound_restriction_end_date"],
                )
                return _write_note(
                    document, "accessrestrict", row["access_restrict"], restriction
                )
        return document

    def overlay(self, document: dict, row: dict) -> tuple[str | None, dict | None]:
        """Apply a row's edits and return (None, edited document) or (failed step, None)."""
        document = document | _drop_empty_values(title=row["title"])
        try:
            for apply_step in (
                write_extents,
                write_date,
                write_notes,
                self.write_access,
            ):
                document = apply_step(document, row)
        except StepFailed as exc:
            return exc.args[0], None
        return None, document

    def update(
        self, rows: list[dict]
    ) -> Iterator[tuple[dict, str, int | None, str | None]]:
        """Yield each row with its status and, if updated, the record's new version and JSON."""
        uri_counts = Counter(row["archival_object_uri"] for row in rows)
        for row in rows:
            uri = row["archival_object_uri"]
            version = get_nested(self.stored, uri, "lock_version")
            edited = (
                self.overlay(self.documents[uri], row)[1]
                if uri in self.documents
                else None
            )
            if version is None:
                yield row, "not_found", None, None
            elif uri_counts[uri] > 1:
                yield row, "duplicate_target", None, None
            elif edited is None:
                yield row, "failed", None, None
            elif (
                uri in self.newest_change
                and self.newest_change[uri]["lock_version"] > version
            ):
                yield row, "conflict", None, None
            else:
                yield row, "updated", version + 1, compact(edited)

    def create(self, rows: list[dict]) -> Iterator[tuple[dict, str, str | None]]:
        """Yield each row with its status and, if created, the new record's JSON."""
        ref_columns = {
            "repository": "repository",
            "resource": "resource",
            "parent": "archival_object_uri",
        }
        for row in rows:
            if row["archival_object_uri"] not in self.stored:
                yield row, "parent_not_found", None
                continue
            record = _drop_empty_values(
                jsonmodel_type="archival_object", level="file", publish=True
            )
            record |= {
                field: {"ref": row[column] or ""}
                for field, column in ref_columns.items()
            }
            record |= {name: [] for name in ("dates", "extents", "instances", "notes")}
            yield row, "created", compact(self.overlay(record, row)[1])

    def in_order(self) -> Iterator[tuple[str, int, int, int, int, str]]:
        """Apply updates in row ID order and yield one result per record.

        Each result is (URI, applied count, failed count, last row ID, final version, final JSON).
        """
        rows_by_uri = defaultdict(list)
        for row, _ in self.pairs():
            rows_by_uri[row["archival_object_uri"]].append(row)
        for uri, rows in rows_by_uri.items():
            document, num_applied = self.documents[uri], 0
            for row in rows:
                failed_step, edited = self.overlay(document, row)
                if not failed_step:
                    document, num_applied = edited, num_applied + 1
            version = self.stored[uri]["lock_version"] + num_applied
            yield uri, num_applied, len(rows) - num_applied, rows[-1][
                "row_id"
            ], version, compact(document)


@dataclass(frozen=True)
class Sheet:
    """An uploaded file parsed with the standard library CSV reader."""

    path: str
    header: list[str]
    records: list[list[str]]

    @classmethod
    def parse(cls, upload: dict) -> "Sheet":
        stream = io.TextIOWrapper(io.BytesIO(upload["file_bytes"]), "latin-1")
        header, *records = [cells for cells in csv.reader(stream) if cells] or [[]]
        return cls(upload["file_path"], header, records)

    @property
    def mode(self) -> str | None:
        return get_mode({"file_path": self.path})

    @property
    def missing(self) -> list[str]:
        required_columns = TEMPLATE_COLUMNS[0 if self.mode == "create" else 2 :]
        return [name for name in required_columns if name not in self.header]

    @property
    def verdict(self) -> str:
        checks = {
            "no_mode": not self.mode,
            "empty": not self.header,
            "bad_header": self.missing,
        }
        return next((error for error, failed in checks.items() if failed), "ok")

    @property
    def rows(self) -> list[dict]:
        return [
            {"file_path": self.path, "row_no": row_no}
            | {
                name: dict(zip(self.header, cells, strict=True)).get(name)
                for name in TEMPLATE_COLUMNS
            }
            for row_no, cells in enumerate(self.records)
            if len(cells) == len(self.header)
        ]

    @property
    def malformed(self) -> dict[int, list[str]]:
        return {
            row_no: cells
            for row_no, cells in enumerate(self.records)
            if len(cells) != len(self.header)
        }


def parse_sheets(tables: Tables) -> list[Sheet]:
    return [Sheet.parse(upload) for upload in tables.rows("template_file")]


def parse_leading_objects(text: str) -> tuple[list[dict], bool]:
    """Return the JSON objects at the start of the text and whether unparsed content remains."""
    objects = []
    while (text := text.lstrip(" \t\r\n")).startswith("{"):
        try:
            value, length = json.JSONDecoder().raw_decode(text)
        except ValueError:
            break
        objects.append(value)
        text = text[length:]
    return objects, bool(text)


def document_to_cells(document: dict) -> dict:
    """Flatten a document into values for the editable template columns."""

    def join_or_none(values, separator):
        return separator.join(values) if values else None

    def get_note_values(note_type, *path):
        notes = (
            note
            for note in document.get("notes") or []
            if note.get("type") == note_type
        )
        return [
            value for note in notes if (value := get_nested(note, *path)) is not None
        ]

    cells = dict.fromkeys(TEMPLATE_COLUMNS[3:]) | {"title": document.get("title")}
    for name in ("number", "extent_type", "portion", "container_summary"):
        for idx in (0, 1):
            cells[f"extent_{name.removeprefix('extent_')}_{idx + 1}"] = get_nested(
                document, "extents", idx, name
            )
    for name in ("expression", "begin", "end", "date_type", "label"):
        values = {date.get(name) or "" for date in document.get("dates") or []}
        cells[f"date_{name.removeprefix('date_')}"] = join_or_none(sorted(values), "; ")
    for name, note_type in NOTE_TYPE_OF.items():
        cells[name] = join_or_none(
            sorted(set(get_note_values(note_type, "subnotes", 0, "content"))), "; "
        )

    restriction_path = ("accessrestrict", "rights_restriction")
    restriction_types = (
        ", ".join(type_list)
        for type_list in get_note_values(
            *restriction_path, "local_access_restriction_type"
        )
    )
    cells["machine_actionable_restriction_type"] = join_or_none(
        [re.sub(r"[][\"]", "", t) for t in restriction_types], ","
    )
    cells["access_restrict"] = join_or_none(
        get_note_values("accessrestrict", "subnotes", 0, "content"), ","
    )
    for bound in ("begin", "end"):
        cells[f"timebound_restriction_{bound}_date"] = join_or_none(
            get_note_values(*restriction_path, bound), ","
        )
    return cells
