"""End-to-end CLI tests, from a settings file and a folder of sheets to a published snapshot."""

import json
from pathlib import Path

import pytest

from fondsmith.cli import main
from fondsmith.sources.outputs import Run
from tests.support.rows import document, note, note_row, sheet_bytes, sheet_row, uri
from tests.support.tables import assert_rows


def test_apply_folder_is_idempotent(spark, catalogue_of, tmp_path, out, capsys):
    input_dir = tmp_path / "to create"
    input_dir.mkdir()
    (input_dir / "update.csv").write_bytes(
        sheet_bytes(sheet_row(0, 1, title="Zoë")) + b"too,short\n"
    )
    (input_dir / "create.csv").write_bytes(
        sheet_bytes(sheet_row(0, 1, title="New"), sheet_row(1, 9))
    )
    (input_dir / "other.csv").write_bytes(b"")
    settings_path = tmp_path / "settings.json"
    tables = catalogue_of(record_document=[document(1)])
    folders = {
        "catalogue_folder": tables.folder,
        "input_folder": str(input_dir),
        "output_folder": out,
    }
    settings_path.write_text(json.dumps(folders | {"run_id": "r1"}))

    main(["apply", str(settings_path)])
    assert "parent_not_found" in capsys.readouterr().out
    assert_rows(
        Run(spark, out, "r1")
        .output("audit")
        .read()
        .select("file_path", "row_no", "status"),
        [
            ("update.csv", 0, "updated"),
            ("update.csv", 1, "malformed"),
            ("create.csv", 0, "created"),
            ("create.csv", 1, "parent_not_found"),
            ("other.csv", -1, "no_mode"),
        ],
    )
    snapshot_df = tables.snapshot(spark, out)
    titles_df = snapshot_df.selectExpr("uri", "get_json_object(record_json, '$.title')")
    assert_rows(titles_df, [(uri(1), "Zoë"), (uri(2), "New")])

    first_run_files = sorted(Path(out).rglob("*"))
    (input_dir / "late update.csv").write_bytes(
        sheet_bytes(sheet_row(0, 1, title="Too late"))
    )
    main(["apply", str(settings_path)])
    assert sorted(Path(out).rglob("*")) == first_run_files


def test_passes_options_to_job(spark, catalogue_of, out):
    restriction_note = note("accessrestrict", rights_restriction={"end": "2030"})
    tables = catalogue_of(
        archival_object=[{"id": 1, "repo_id": 12}],
        record_note=[note_row(1, restriction_note, owner=1)],
    )
    main(["restrictions_expired", tables.folder, "--day", "2031-01-01", "--save", out])
    assert spark.read.parquet(out).first().can_open


def test_rejects_incomplete_settings_and_reports_missing_key(tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text('{"run_id": "r1"}')
    with pytest.raises(SystemExit):
        main(["apply", str(settings_path)])
    assert "input_folder" in capsys.readouterr().err


def test_edit_command_requires_output_dir_for_backups(capsys):
    with pytest.raises(SystemExit):
        main(["bulk_update", "catalogue"])
    assert "--output-dir" in capsys.readouterr().err.splitlines()[-1]
