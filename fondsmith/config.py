"""Job configuration and defaults."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

DEFAULT_REPOSITORY = 12

# A record is file-level when its level term contains this substring, so sub-files also match.
FILE_LEVEL = "file"


@dataclass(frozen=True)
class ReportScope:
    """Record filters for a report. ``identifier`` and ``level`` match as literal substrings."""

    repository: int = DEFAULT_REPOSITORY
    identifier: str = "MS 343"
    level: str = FILE_LEVEL


@dataclass(frozen=True)
class AccessNoteTemplate:
    """Standard access note text. ``{subject}`` is a placeholder for the item to request."""

    with_subject: str = "Originals are closed. Request a copy of {subject} at the desk."
    without_subject: str = "Originals are closed. Request a copy at the desk."


DEFAULT_SCOPE = ReportScope()
DEFAULT_ACCESS_NOTE_TEMPLATE = AccessNoteTemplate()


@dataclass(frozen=True)
class ApplyConfig:
    """Settings for applying one folder of sheets."""

    catalogue_folder: str
    input_folder: str
    output_folder: str
    run_id: str
    repository: int = DEFAULT_REPOSITORY
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE
    escaped_names: bool = False
    publish_snapshot: bool = True

    @classmethod
    def load(cls, path: str | Path) -> ApplyConfig:
        """Load settings from a JSON file whose keys match the field names."""
        settings = json.loads(Path(path).read_text(encoding="utf-8"))
        note_template = AccessNoteTemplate(**settings.pop("wording", {}))
        return cls(wording=note_template, **settings)
