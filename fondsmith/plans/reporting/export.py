"""Export the report as edit sheets and check its round-trip consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.config import DEFAULT_SCOPE, ReportScope
from fondsmith.functions.json_values import canonical_json
from fondsmith.functions.text import (
    count_non_latin_1,
    replace_non_latin_1,
    null_string,
    normalize_line_endings,
)
from fondsmith.functions.uris import uri_to_file_stem
from fondsmith.operators.edits import rows_to_edits
from fondsmith.operators.fetch import with_documents
from fondsmith.operators.overlay import EDITED_LISTS, apply_edits, check_edits
from fondsmith.operators.staging import stage_frame
from fondsmith.plans.reporting.report import REPORT_ORDER, build_report_rows
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.folders import SheetFolder
from fondsmith.sources.outputs import named_output
from fondsmith.sources.sheets import WRITE_OPTIONS, sheet_lines, get_well_formed_rows
from fondsmith.template import TEMPLATE_COLUMNS

# Partition column for the per-resource folders; its name also routes their sheets to the update job.
_EXPORT_FOLDER = "update"


def template_export(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ReportScope = DEFAULT_SCOPE,
    faithful: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the report as Latin-1 CSV sheets, partitioned by resource, and read them back.

    Large resources are split across several sheets in report order. Each export publishes a new
    version of ``sheets`` that replaces the previous one. ``lost_characters`` counts the characters
    that could not be encoded in Latin-1 and were written as '?'.
    """
    report = stage_frame(
        build_report_rows(Catalogue(spark, data_dir), scope, faithful=faithful)
    )
    sort_columns = (_EXPORT_FOLDER, *REPORT_ORDER)
    sanitized_cells = F.transform(
        F.array(*TEMPLATE_COLUMNS),
        lambda cell: replace_non_latin_1(normalize_line_endings(cell)),
    )
    sheets = (
        report.select(
            uri_to_file_stem("resource").alias(_EXPORT_FOLDER),
            *REPORT_ORDER,
            sanitized_cells.alias("cells"),
        )
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .selectExpr(
            _EXPORT_FOLDER,
            *(
                f"cells[{index}] AS {name}"
                for index, name in enumerate(TEMPLATE_COLUMNS)
            ),
        )
    )
    export = named_output(spark, output_dir, "sheets").publish(
        sheets, file_format="csv", partition_by=[_EXPORT_FOLDER], **WRITE_OPTIONS
    )

    lost_char_count = count_non_latin_1(F.concat_ws("", *TEMPLATE_COLUMNS)).cast(
        "bigint"
    )
    encoding_losses = report.select(
        "archival_object_uri", lost_char_count.alias("lost_characters")
    )
    exported_rows = get_well_formed_rows(
        sheet_lines(SheetFolder(spark, export.path).read())
    )
    return exported_rows.join(encoding_losses, "archival_object_uri").select(
        *TEMPLATE_COLUMNS, "lost_characters"
    )


def report_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    scope: ReportScope = DEFAULT_SCOPE,
    faithful: bool = False,
) -> DataFrame:
    """Check which records would change if the unmodified report were applied as edits."""
    catalogue = Catalogue(spark, data_dir)
    rows = build_report_rows(catalogue, scope, faithful=faithful)
    edits = rows_to_edits(rows.withColumnRenamed("archival_object_uri", "uri"), "uri")
    checked_edits = check_edits(
        with_documents(edits, catalogue.table("record_document"))
    )

    change_conditions = {
        "title": F.expr("new_title IS NOT NULL AND NOT new_title <=> old_title")
    }
    for name in EDITED_LISTS:
        differs = canonical_json(f"edited_{name}") != canonical_json(name)
        change_conditions[name] = F.coalesce(differs, F.lit(False))
    is_valid = F.isnull("failed_step")
    flags = {
        f"{name}_changed": F.when(is_valid, changed)
        for name, changed in change_conditions.items()
    }
    compared = apply_edits(checked_edits, null_string()).withColumns(flags)
    return compared.selectExpr(
        "uri AS archival_object_uri",
        f"""CASE WHEN record_json IS NULL THEN 'not_found'
                 WHEN failed_step IS NOT NULL THEN 'failed'
                 WHEN {" OR ".join(flags)} THEN 'changed'
                 ELSE 'same' END AS status""",
        *flags,
    )
