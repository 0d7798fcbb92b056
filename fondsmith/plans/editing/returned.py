"""Re-import exported report sheets and apply only the changes that users made to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import DEFAULT_ACCESS_NOTE_TEMPLATE, AccessNoteTemplate
from fondsmith.functions.text import replace_non_latin_1, normalize_line_endings
from fondsmith.functions.uris import record_uri
from fondsmith.operators.cells import RECORD_KEY
from fondsmith.operators.narrowing import filter_by_keys, stage_with_key_filter
from fondsmith.operators.outcomes import ROW_KEY
from fondsmith.operators.skew import skew_join
from fondsmith.plans.editing.safeguards import CELL_GROUPS
from fondsmith.plans.editing.sheet_run import SheetRun
from fondsmith.plans.reporting.report import flatten
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.template import EDITABLE_COLUMNS

_TARGET_COLUMN = "archival_object_uri"
_ORDERED_CELL_GROUPS = dict(
    sorted(CELL_GROUPS.items(), key=lambda item: EDITABLE_COLUMNS.index(item[1][0]))
)


def _get_exported_cells(catalogue: Catalogue, targets: DataFrame) -> DataFrame:
    """Return an ``exported`` struct of report cell values for each target that matches a record."""
    matched = filter_by_keys(
        catalogue.table("archival_object").withColumn(_TARGET_COLUMN, record_uri()),
        targets,
    )
    records, key_filter = stage_with_key_filter(
        matched.withColumn(RECORD_KEY, F.col("id")), F.col(RECORD_KEY)
    )
    records = records.withColumn("title", F.replace("title", F.lit('"'), F.lit("'")))
    normalized_columns = (
        replace_non_latin_1(normalize_line_endings(name)).alias(name)
        for name in EDITABLE_COLUMNS
    )
    rows = flatten(catalogue, records, key_filter, by_text=True)
    return rows.select(_TARGET_COLUMN, F.struct(*normalized_columns).alias("exported"))


def edited_cells(catalogue: Catalogue, rows: DataFrame) -> DataFrame:
    """Compute each row's ``edited_groups`` (null if never exported) and null out all other cells."""

    def edited_group_sql(group: str, columns: tuple[str, ...]) -> str:
        has_changes = " OR ".join(
            f"coalesce({name}, '') != coalesce(exported.{name}, '')" for name in columns
        )
        return f"if(concat_ws('', {', '.join(columns)}) != '' AND ({has_changes}), '{group}', NULL)"

    joined = skew_join(
        rows,
        _get_exported_cells(catalogue, rows.select(_TARGET_COLUMN)),
        _TARGET_COLUMN,
        ROW_KEY,
        "left",
    )
    group_exprs = ", ".join(
        edited_group_sql(*item) for item in _ORDERED_CELL_GROUPS.items()
    )
    diffs = joined.selectExpr(
        "*", f"if(exported IS NULL, NULL, array({group_exprs})) AS edited"
    )
    return diffs.selectExpr(
        "row_id",
        _TARGET_COLUMN,
        "array_join(edited, ',') AS edited_groups",
        *(
            f"if(edited[{index}] IS NULL, NULL, {name}) AS {name}"
            for index, columns in enumerate(_ORDERED_CELL_GROUPS.values())
            for name in columns
        ),
    )


def returned_report_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    wording: AccessNoteTemplate = DEFAULT_ACCESS_NOTE_TEMPLATE,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Diff returned rows against the export and apply the changed cell groups as one update run.

    Rows with no matching record are marked 'not_reported', and unchanged rows 'unedited'.
    Neither conflicts with other rows for the same record. Clearing a whole group is not an edit.
    """
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    returned_rows = catalogue.table("returned_row")
    diffs = run.keep("edited_cells", lambda: edited_cells(catalogue, returned_rows))
    # Treat every returned sheet as an update, regardless of its file name.
    rows = diffs.filter("edited_groups != ''").selectExpr("*", "'update' AS file_path")
    job = SheetRun(run, catalogue, rows, wording=wording)
    fallback_status = "if(edited_groups IS NULL, 'not_reported', 'unedited')"
    outcomes = diffs.join(job.updates, "row_id", "left").selectExpr(
        "row_id",
        "edited_groups",
        f"coalesce(status, {fallback_status}) AS status",
        "lock_version",
        "record_json",
        "uri",
        "if(edited_groups IS NULL, 'no report holds this URI', reason) AS reason",
    )
    audit = run.keep("audit", run.stamped(outcomes.drop("record_json")))
    rejected = audit.filter("status NOT IN ('updated', 'unedited')")
    run.keep("quarantine", rejected.join(returned_rows, "row_id"))
    job.snapshots.publish(job.updated_records())
    return outcomes.drop("uri", "reason")
