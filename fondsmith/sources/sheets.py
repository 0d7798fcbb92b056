"""Parse and validate edit sheets: Latin-1 CSV files, each with its own header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.csv_text import split_csv_cells, split_csv_records
from fondsmith.functions.text import LATIN_1, normalize_line_endings
from fondsmith.functions.uris import sheet_mode
from fondsmith.operators.skew import spread
from fondsmith.operators.staging import with_column_evaluated_once
from fondsmith.template import TEMPLATE_COLUMNS

HEADER_ROW = -1
SHEET_ROW_KEY = ("file_path", "row_no")
FILE_CHECK_COLUMNS = (
    "file_path",
    "mode",
    "verdict",
    "missing_columns",
    "unknown_columns",
    "data_rows",
)

WRITE_OPTIONS = {
    "header": True,
    "encoding": LATIN_1,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TEMPLATE_NAMES = f"array{TEMPLATE_COLUMNS}"


def check_files(files_df: DataFrame) -> DataFrame:
    """Split each file into ``records`` and validate its path and ``header``.

    Only create sheets require the repository and resource columns.
    """
    text = normalize_line_endings(F.decode("file_bytes", LATIN_1))
    header = F.coalesce(split_csv_cells(F.get("records", 0)), F.array())
    return (
        files_df.select(
            "file_path",
            sheet_mode().alias("mode"),
            split_csv_records(text).alias("records"),
        )
        .withColumn("header", header)
        .selectExpr(
            "*",
            f"""array_join(array_except({_TEMPLATE_NAMES}, concat(
                header, if(mode <=> 'create', array(), array('repository', 'resource'))
            )), ',') AS missing_columns""",
            f"""size(filter(header, name -> NOT array_contains({_TEMPLATE_NAMES}, name)))
                AS unknown_columns""",
            "bigint(greatest(size(records) - 1, 0)) AS data_rows",
        )
        .selectExpr(
            "*",
            """CASE WHEN mode IS NULL THEN 'no_mode' WHEN size(records) = 0 THEN 'empty'
                    WHEN missing_columns != '' THEN 'bad_header' ELSE 'ok' END AS verdict""",
        )
    )


def sheet_lines(files_df: DataFrame) -> DataFrame:
    """Return one row per CSV record, with ``cells``, ``raw_text`` and file validation results.

    Every file, even an empty one, also has a row numbered ``HEADER_ROW``. Records are
    repartitioned before being split into cells, so that neither one huge sheet nor many small
    files determine downstream partitioning.
    """
    records_df = (
        check_files(files_df)
        .selectExpr(
            *FILE_CHECK_COLUMNS,
            "records",
            "size(header) AS expected_cells",
            # Duplicate column names use the last occurrence; missing ones index past the last cell.
            f"""transform({_TEMPLATE_NAMES},
                name -> int(size(header) - array_position(reverse(header), name))) AS places""",
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (record_no, raw_text)"
        )
        .selectExpr(
            "* EXCEPT (record_no)", "bigint(coalesce(record_no, 0) - 1) AS row_no"
        )
    )
    return with_column_evaluated_once(
        spread(records_df, *SHEET_ROW_KEY), "cells", split_csv_cells(F.col("raw_text"))
    )


def get_file_checks(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(f"row_no = {HEADER_ROW}").select(*FILE_CHECK_COLUMNS)


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return all records, including headers, from files that failed validation."""
    return lines_df.filter("verdict != 'ok'").select(
        *SHEET_ROW_KEY, "verdict", "raw_text"
    )


def get_well_formed_rows(lines_df: DataFrame) -> DataFrame:
    """Map records with the expected cell count to template columns; missing columns are null."""
    cell_exprs = (
        f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(TEMPLATE_COLUMNS)
    )
    well_formed_df = lines_df.filter(
        f"row_no != {HEADER_ROW} AND size(cells) = expected_cells"
    )
    return well_formed_df.selectExpr(*SHEET_ROW_KEY, *cell_exprs)


def get_malformed_rows(lines_df: DataFrame) -> DataFrame:
    """Return records whose cell count differs from the header's, so columns may be misaligned."""
    return lines_df.filter(
        f"row_no != {HEADER_ROW} AND size(cells) != expected_cells"
    ).selectExpr(
        *SHEET_ROW_KEY,
        "if(size(cells) < expected_cells, 'short', 'long') AS problem",
        "expected_cells",
        "size(cells) AS found_cells",
        "cells[0] AS first_cell",
        "raw_text",
    )


def audit_unusable_lines(lines_df: DataFrame) -> DataFrame:
    """Build audit entries for rejected files and malformed records."""
    is_header = f"row_no = {HEADER_ROW}"
    return lines_df.filter(
        f"if(verdict = 'ok', size(cells) != expected_cells, {is_header})"
    ).selectExpr(
        *SHEET_ROW_KEY,
        "mode",
        f"if({is_header}, verdict, 'malformed') AS status",
        """CASE verdict
            WHEN 'ok' THEN size(cells) || ' cells under a header of ' || expected_cells
            WHEN 'bad_header' THEN 'the header lacks ' || missing_columns
            WHEN 'no_mode' THEN 'the path says neither create nor update'
            ELSE 'the file has no header' END AS reason""",
    )
