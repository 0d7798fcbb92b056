"""Completeness and extent metrics for record descriptions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.functions.text import join_matching_names
from fondsmith.operators.cells import RECORD_KEY, filter_record_children
from fondsmith.operators.parsing import filter_notes_by_type, parse_readable_rows
from fondsmith.operators.terms import filter_file_level, with_terms
from fondsmith.sources.catalogue import Catalogue
from fondsmith.sources.outputs import named_output
from fondsmith.template import ACCESS_TYPE, EXTENT_SLOTS, SCOPE_TYPE

# Required description elements for a file-level record.
ELEMENTS = ("title", "date", "extent", "scope", "access")

BYTES_PER_UNIT = {
    "kilobytes": 1e3,
    "megabytes": 1e6,
    "gigabytes": 1e9,
    "terabytes": 1e12,
}


def _flag_missing_elements(catalogue: Catalogue) -> DataFrame:
    """Return file-level records with a ``no_<element>`` flag for each required element."""
    terms = catalogue.terms()
    dates = catalogue.table("record_date").filter(
        "date_expression != '' OR date_begin != ''"
    )
    extents = with_terms(
        catalogue.table("record_extent"),
        terms,
        unit="extent_type_id",
        portion="portion_id",
    ).filter("extent_number != '' AND unit IS NOT NULL AND portion IS NOT NULL")
    notes = filter_notes_by_type(
        catalogue.for_parsing("record_note"), SCOPE_TYPE, ACCESS_TYPE
    )
    element_dfs = (
        dates.selectExpr(RECORD_KEY, "'date' AS element"),
        extents.selectExpr(RECORD_KEY, "'extent' AS element"),
        notes.filter("wording != ''").selectExpr(
            RECORD_KEY, f"if(note_type = '{SCOPE_TYPE}', 'scope', 'access') AS element"
        ),
    )
    presence_flags = (
        filter_record_children(reduce(DataFrame.unionByName, element_dfs))
        .groupBy(F.col(RECORD_KEY).alias("id"))
        .agg(
            *(
                F.expr(f"bool_or(element = '{name}') AS has_{name}")
                for name in ELEMENTS[1:]
            )
        )
    )
    return (
        filter_file_level(catalogue.table("archival_object"), terms)
        .selectExpr(
            "id", "repo_id", "root_record_id AS resource_id", "title != '' AS has_title"
        )
        .join(presence_flags, "id", "left")
        .selectExpr("*", *(f"has_{name} IS NOT TRUE AS no_{name}" for name in ELEMENTS))
    )


def description_gaps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a worklist of incomplete file-level records and their missing elements."""
    worklist = _flag_missing_elements(Catalogue(spark, data_dir)).select(
        F.col("id").alias(RECORD_KEY),
        "resource_id",
        join_matching_names({name: F.col(f"no_{name}") for name in ELEMENTS}).alias(
            "missing_elements"
        ),
        F.expr(" + ".join(f"int(no_{name})" for name in ELEMENTS)).alias(
            "missing_count"
        ),
    )
    return named_output(spark, output_dir, "worklist").store(
        worklist.filter("missing_count > 0")
    )


def description_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count file-level records missing each element, per resource, per repository and overall."""
    flags = [f"no_{name}" for name in ELEMENTS]
    resource_counts = (
        _flag_missing_elements(Catalogue(spark, data_dir))
        .groupBy("repo_id", "resource_id")
        .agg(
            F.count("*").alias("records"),
            *(F.expr(f"count_if({flag}) AS {flag}") for flag in flags),
            F.expr(f"count_if(NOT ({' OR '.join(flags)})) AS complete"),
        )
    )
    count_columns = ("records", *flags, "complete")
    grain = "CASE grouping_id() WHEN 0 THEN 'resource' WHEN 1 THEN 'repository' ELSE 'all' END"
    return (
        resource_counts.rollup("repo_id", "resource_id")
        .agg(
            F.expr(f"{grain} AS grain"),
            *(F.expr(f"sum({name}) AS {name}") for name in count_columns),
        )
        .selectExpr(
            "grain",
            "repo_id",
            "resource_id",
            *count_columns,
            "complete / records AS complete_share",
        )
    )


def extent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum file-level extents by resource and unit, converting digital sizes to bytes.

    Numbers that are not plain decimals, such as 'ca. 4', are counted as ``unusable``.
    """
    catalogue = Catalogue(spark, data_dir)
    terms = catalogue.terms()
    file_records = filter_file_level(
        catalogue.table("archival_object"), terms
    ).selectExpr(f"id AS {RECORD_KEY}", "root_record_id AS resource_id")
    factor = F.create_map(
        *(F.lit(part) for unit in BYTES_PER_UNIT.items() for part in unit)
    )
    factor = F.try_element_at(factor, "term")
    number = F.col("extent_number")
    amount = F.when(number.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), number.try_cast("double"))
    sizes = with_terms(
        catalogue.table("record_extent"), terms, term="extent_type_id"
    ).select(
        RECORD_KEY,
        F.coalesce(F.when(factor.isNotNull(), "bytes"), "term", F.lit("unknown")).alias(
            "unit"
        ),
        (amount * F.coalesce(factor, F.lit(1.0))).alias("size"),
    )
    return (
        sizes.join(file_records, RECORD_KEY)
        .groupBy("resource_id", "unit")
        .agg(
            F.count("*").alias("extents"),
            F.count_if(F.isnull("size")).alias("unusable"),
            F.sum("size").alias("total"),
        )
    )


def multi_valued_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per repository with too many dates, extents or notes to edit safely in a row."""
    catalogue = Catalogue(spark, data_dir)
    notes = parse_readable_rows(
        catalogue.for_parsing("record_note"), "notes", "note", "struct<type: string>"
    )
    child_dfs = (
        catalogue.table("record_date").selectExpr(
            RECORD_KEY, "'dates' AS list", "'' AS type"
        ),
        catalogue.table("record_extent").selectExpr(
            RECORD_KEY, "'extents' AS list", "'' AS type"
        ),
        notes.selectExpr(RECORD_KEY, "'notes' AS list", "note.type").filter(
            "type IS NOT NULL"
        ),
    )
    conditions = {
        "multi_date": "list = 'dates'",
        "multi_extent": "list = 'extents'",
        "over_two_extents": f"list = 'extents' AND count > {len(EXTENT_SLOTS)}",
        "multi_note": "list = 'notes'",
        "multi_any": "true",
    }
    multi_valued_records = (
        filter_record_children(reduce(DataFrame.unionByName, child_dfs))
        .groupBy(RECORD_KEY, "list", "type")
        .count()
        .filter("count > 1")
        .groupBy(F.col(RECORD_KEY).alias("id"))
        .agg(
            *(
                F.expr(f"bool_or({condition}) AS {name}")
                for name, condition in conditions.items()
            )
        )
    )
    return (
        catalogue.table("archival_object")
        .join(multi_valued_records, "id", "left")
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("records"),
            *(F.count_if(name).alias(name) for name in conditions),
        )
        .selectExpr("*", "multi_any / records AS multi_share")
    )
