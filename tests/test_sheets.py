"""Compare sheet parsing with Python's CSV reader, and cell checks with reference results."""

from collections import Counter

from fondsmith.plans.sheets import checks, intake
from fondsmith.sources.outputs import Run
from fondsmith.streaming.uploads import stream_template_intake
from fondsmith.template import TEMPLATE_COLUMNS
from tests.support.brute_force import parse_sheets
from tests.support.tables import assert_rows


def test_template_csv_read(spark, tables):
    expected = (
        tuple(row.values()) for sheet in parse_sheets(tables) for row in sheet.rows
    )
    assert_rows(intake.template_csv_read(spark, tables.folder), expected)


def test_template_csv_quarantine(spark, tables):
    expected = []
    for sheet in parse_sheets(tables):
        for row_no, cells in sheet.malformed.items():
            reason = "short" if len(cells) < len(sheet.header) else "long"
            expected.append(
                (sheet.path, row_no, reason, len(sheet.header), len(cells), cells[0])
            )
    result = intake.template_csv_quarantine(spark, tables.folder)
    assert_rows(result.filter("raw_text != ''").drop("raw_text"), expected)


def test_template_file_check(spark, tables):
    expected = (
        (
            sheet.path,
            sheet.mode,
            sheet.verdict,
            ",".join(sheet.missing),
            sum(name not in TEMPLATE_COLUMNS for name in sheet.header),
            len(sheet.records),
        )
        for sheet in parse_sheets(tables)
    )
    assert_rows(intake.template_file_check(spark, tables.folder), expected)


def test_stream_template_intake(spark, tables):
    expected = []
    for sheet in parse_sheets(tables):
        rows, malformed = (
            (sheet.rows, sheet.malformed) if sheet.verdict == "ok" else ([], {})
        )
        target_uris = {row["archival_object_uri"] for row in rows} - {""}
        expected.append(
            (
                sheet.path,
                sheet.mode,
                sheet.verdict,
                *map(len, (rows, malformed, target_uris)),
            )
        )
    assert_rows(stream_template_intake(spark, tables.folder), expected)


def repair_mojibake(cell):
    try:
        return cell and cell.encode("latin-1").decode("utf-8")
    except UnicodeError:
        return cell


def test_template_encoding_repair(spark, tables, out):
    rows = tables.rows("template_row")
    expected = (
        (row["row_id"], name, row[name], repair_mojibake(row[name]))
        for row in rows
        for name in TEMPLATE_COLUMNS
        if repair_mojibake(row[name]) != row[name]
    )
    result = checks.template_encoding_repair(
        spark, tables.folder, output_dir=out, run_id="r1"
    )
    assert_rows(result, expected)
    repaired = (
        row | {name: repair_mojibake(row[name]) for name in TEMPLATE_COLUMNS}
        for row in rows
    )
    written_df = Run(spark, out, "r1").output("repaired_rows").read()
    assert_rows(written_df, (tuple(row.values()) for row in repaired))


def edit_distance(source, target):
    source, target = (text.encode().lower().decode() for text in (source, target))
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    prev[i] + (source_char != target_char),
                    prev[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return costs[-1]


def test_vocabulary_suggestions(spark, tables):
    findings = tables.sql("template_vocabulary_check").to_pylist()
    terms = tables.rows("enumeration_value")
    expected = []
    for (name, cell), count in Counter(
        (row["list_name"], row["cell"]) for row in findings
    ).items():
        candidates = (row["term"] for row in terms if row["list_name"] == name)
        distance, term = min((edit_distance(cell, term), term) for term in candidates)
        expected.append(
            (name, cell, count, *((term, distance) if distance <= 2 else (None, None)))
        )
    assert_rows(checks.vocabulary_suggestions(spark, tables.folder), expected)
