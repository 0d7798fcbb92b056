"""Validate sheet rows to catch errors before a run writes them to the catalogue."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.periods import period_start_date, period_end_date
from fondsmith.functions.text import ascii_lower, repair_mojibake
from fondsmith.functions.uris import record_uri, repository_uri, resource_uri
from fondsmith.operators import edits
from fondsmith.operators.cells import ACCESS_SEPARATOR, NOTE_COLUMNS, SEPARATOR
from fondsmith.operators.skew import join_summary, collect_salts, with_salt
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import Run
from fondsmith.template import (
    DATE_COLUMNS,
    EDITABLE_COLUMNS,
    EXTENT_FIELDS,
    EXTENT_SLOTS,
    RESTRICTION_BEGIN,
    RESTRICTION_COLUMNS,
    RESTRICTION_END,
    TEMPLATE_COLUMNS,
    TERM_LIST_OF,
)

MAX_TYPO_DISTANCE = 2


def _unpivot(rows: DataFrame, structs: Iterable[str]) -> DataFrame:
    """Unpivot each sheet row into one row per struct, each given as a SQL list of named fields."""
    structs_sql = ", ".join(f"struct({fields})" for fields in structs)
    return rows.selectExpr("row_id", f"inline(array({structs_sql}))")


def _log_warnings(run: Run, check_name: str, findings: DataFrame) -> DataFrame:
    warnings = run.stamped(
        findings.selectExpr("'warning' AS severity", f"'{check_name}' AS check", "*")
    )
    return run.keep(f"audit_{check_name}", warnings).select(findings.columns)


def unknown_terms(catalogue: Catalogue) -> DataFrame:
    dropdown_cells = _unpivot(
        catalogue.table("template_row"),
        (
            f"'{name}' AS column_name, '{term_list}' AS list_name, {name} AS cell"
            for name, term_list in TERM_LIST_OF.items()
        ),
    ).filter("cell != ''")
    terms = catalogue.terms().selectExpr("list_name", "term AS cell")
    return dropdown_cells.join(terms, ["list_name", "cell"], "left_anti").select(
        dropdown_cells.columns
    )


def template_vocabulary_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Log warnings for drop-down cells with no exact match in their controlled vocabulary."""
    findings = unknown_terms(Catalogue(spark, data_dir))
    return _log_warnings(Run.open(spark, output_dir, run_id), "vocabulary", findings)


def vocabulary_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest term within ``MAX_TYPO_DISTANCE`` for each unknown drop-down value."""
    catalogue = Catalogue(spark, data_dir)
    unknown_values = unknown_terms(catalogue).groupBy("list_name", "cell").count()
    term_lists = (
        catalogue.terms().groupBy("list_name").agg(F.collect_set("term").alias("terms"))
    )

    def score_term(term: Column) -> Column:
        distance = F.levenshtein(ascii_lower("cell"), ascii_lower(term))
        return F.struct(distance.alias("distance"), term.alias("suggestion"))

    candidates = F.filter(
        "terms",
        lambda term: F.abs(F.length(term) - F.length("cell")) <= MAX_TYPO_DISTANCE,
    )
    close_matches = F.filter(
        F.transform(candidates, score_term),
        lambda term: term["distance"] <= MAX_TYPO_DISTANCE,
    )
    return (
        unknown_values.join(term_lists, "list_name", "left")
        .withColumn("best", F.array_min(close_matches))
        .selectExpr(
            "list_name",
            "cell",
            "count AS occurrences",
            "best.suggestion",
            "best.distance",
        )
    )


def joined_cells(catalogue: Catalogue) -> DataFrame:
    separators = dict.fromkeys((*DATE_COLUMNS, *NOTE_COLUMNS), SEPARATOR)
    separators |= dict.fromkeys(RESTRICTION_COLUMNS, ACCESS_SEPARATOR)
    cells = _unpivot(
        catalogue.table("template_row"),
        (
            f"'{name}' AS column_name, {name} AS cell, '{separator}' AS separator"
            for name, separator in separators.items()
        ),
    )
    return cells.filter("contains(cell, separator)").selectExpr(
        "row_id", "column_name", "cell", "size(split(cell, separator)) AS pieces"
    )


def template_multi_value_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Log warnings for cells with the report's separator, whose values would be saved as one."""
    findings = joined_cells(Catalogue(spark, data_dir))
    return _log_warnings(Run.open(spark, output_dir, run_id), "multi_value", findings)


def ignored_cells(catalogue: Catalogue) -> DataFrame:
    when_standard_note = (
        f"WHEN {edits.REQUESTS_STANDARD_NOTE} THEN 'standard_note_wins'"
    )
    when_no_text = "WHEN coalesce(access_restrict, '') = '' THEN 'no_access_text'"
    reasons = {
        f"{field}_{slot}": f"WHEN NOT {edits.slot_is_complete(slot)} THEN 'incomplete_extent'"
        for slot in EXTENT_SLOTS
        for field in EXTENT_FIELDS
    }
    reasons |= dict.fromkeys(
        DATE_COLUMNS, f"WHEN NOT {edits.DATE_IS_COMPLETE} THEN 'incomplete_date'"
    )
    reasons |= {"access_restrict": when_standard_note}
    reasons |= dict.fromkeys(
        RESTRICTION_COLUMNS, f"{when_standard_note} {when_no_text}"
    )
    return _unpivot(
        catalogue.table("template_row"),
        (
            f"'{name}' AS column_name, {name} AS cell, CASE {reason} END AS reason"
            for name, reason in reasons.items()
        ),
    ).filter("cell != '' AND reason IS NOT NULL")


def template_ignored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty cells a run would ignore because of other values in the same row."""
    return ignored_cells(Catalogue(spark, data_dir))


def date_problems(catalogue: Catalogue) -> DataFrame:
    pairs = {
        "date": ("date_begin", "date_end"),
        "restriction": (RESTRICTION_BEGIN, RESTRICTION_END),
    }
    periods = _unpivot(
        catalogue.table("template_row"),
        (
            f"'{pair}' AS pair, nullif({begin}, '') AS begin_cell, nullif({end}, '') AS end_cell"
            for pair, (begin, end) in pairs.items()
        ),
    ).withColumns(
        {"starts": period_start_date("begin_cell"), "ends": period_end_date("end_cell")}
    )
    return periods.selectExpr(
        "row_id",
        "pair",
        """explode(array(
            if(begin_cell IS NOT NULL AND starts IS NULL, 'bad_begin', NULL),
            if(end_cell IS NOT NULL AND ends IS NULL, 'bad_end', NULL),
            if(starts > ends, 'reversed', NULL)
        )) AS problem""",
        "begin_cell",
        "end_cell",
    ).filter("problem IS NOT NULL")


def template_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the begin and end dates that are invalid or in the wrong order."""
    return date_problems(Catalogue(spark, data_dir))


def repair_encoding(rows: DataFrame) -> DataFrame:
    """Repair mojibake (UTF-8 decoded as Latin-1) in every template column."""
    repaired = F.transform(
        F.array(*TEMPLATE_COLUMNS), lambda cell: F.coalesce(repair_mojibake(cell), cell)
    )
    cell_exprs = {
        name: f"repaired[{index}] AS {name}"
        for index, name in enumerate(TEMPLATE_COLUMNS)
    }
    columns = (cell_exprs.get(name, name) for name in rows.columns)
    return rows.withColumn("repaired", repaired).selectExpr(*columns)


def garbled_cells(catalogue: Catalogue) -> DataFrame:
    rows = catalogue.for_parsing("template_row")
    cells = _unpivot(
        rows,
        (f"'{name}' AS column_name, {name} AS original" for name in TEMPLATE_COLUMNS),
    )
    return cells.withColumn("repaired", repair_mojibake("original")).filter(
        "repaired IS NOT NULL"
    )


def template_encoding_repair(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write a copy of all rows with mojibake repaired, and return the affected cells."""
    catalogue = Catalogue(spark, data_dir)
    run = Run.open(spark, output_dir, run_id)
    run.keep("repaired_rows", repair_encoding(catalogue.for_parsing("template_row")))
    return garbled_cells(catalogue)


def update_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unknown or duplicate update targets, with any conflicting columns.

    A column has a conflict exactly when its minimum and maximum non-empty values differ, so each
    target takes constant space regardless of how many rows reference it.
    """
    catalogue = Catalogue(spark, data_dir)
    updates = edits.select_update_rows(catalogue.table("template_row")).selectExpr(
        "coalesce(uri, '') AS uri",
        "row_id",
        "file_path",
        *(f"if({name} = '', NULL, {name}) AS {name}" for name in EDITABLE_COLUMNS),
    )
    conflict_exprs = (
        f"if(min({name}) != max({name}), '{name}', NULL)" for name in EDITABLE_COLUMNS
    )
    targets = updates.groupBy("uri").agg(
        F.count("*").alias("sheet_rows"),
        F.count_distinct("file_path").alias("sheets"),
        F.min("row_id").alias("first_row_id"),
        F.expr(f"concat_ws(',', {', '.join(conflict_exprs)}) AS clashing_columns"),
    )
    known_uris = catalogue.table("record_document").selectExpr(
        "uri", "true AS is_known"
    )
    return (
        targets.join(known_uris, "uri", "left")
        .selectExpr(
            "uri", "is_known IS NOT NULL AS target_exists", *targets.columns[1:]
        )
        .filter("sheet_rows > 1 OR NOT target_exists")
    )


def get_parent_flags(catalogue: Catalogue) -> DataFrame:
    records = catalogue.table("archival_object")
    parents = records.select(
        record_uri().alias("parent_uri"),
        F.col("id").alias("parent_id"),
        repository_uri().alias("its_repository"),
        resource_uri().alias("its_resource"),
    )
    rows = edits.select_create_rows(catalogue.table("template_row"))
    # Deduplicate on (parent, title) so that each pair is looked up only once.
    salted = with_salt(
        rows.selectExpr("*", "struct(parent_uri, title) AS wish"), "row_id"
    )
    lookup_keys = salted.groupBy("wish").agg(collect_salts()).selectExpr("*", "wish.*")
    titles = records.filter("title != ''").selectExpr(
        "parent_id", "title", "true AS is_taken"
    )
    lookup_results = (
        lookup_keys.join(parents, "parent_uri", "left")
        .join(titles.distinct(), ["parent_id", "title"], "left")
        .drop("parent_uri", "title")
    )

    def build_flag_expr(name: str, condition: str) -> str:
        return f"if(parent_id IS NULL, NULL, coalesce({condition}, false)) AS {name}"

    return join_summary(salted, lookup_results, ["wish"]).selectExpr(
        "row_id",
        "parent_id",
        build_flag_expr("repository_matches", "repository = its_repository"),
        build_flag_expr("resource_matches", "resource = its_resource"),
        build_flag_expr("title_exists", "is_taken"),
    )


def create_parent_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each new record for a missing or mismatched parent and a duplicate sibling title."""
    return get_parent_flags(Catalogue(spark, data_dir))
