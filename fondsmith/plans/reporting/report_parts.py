"""Catalogue-wide reports for each group of cells, and a diff of reported and actual values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.operators import cells
from fondsmith.operators.cells import NOTE_COLUMNS, RECORD_KEY
from fondsmith.operators.parsing import may_have_note_type, parse_notes
from fondsmith.sources.catalogue import Catalogue
from fondsmith.template import ACCESS_COLUMNS, ACCESS_TYPE, EXTENT_SLOTS, NOTE_TYPE_OF

_DESCRIPTIVE_TYPES = tuple(NOTE_TYPE_OF.values())


def _filter_existing_records(catalogue: Catalogue, df: DataFrame) -> DataFrame:
    return cells.filter_existing_records(df, catalogue.table("archival_object"))


def _build_note_cells(
    catalogue: Catalogue, note_types: tuple[str, ...], *, by_text: bool
) -> DataFrame:
    notes = catalogue.for_parsing("record_note")
    return _filter_existing_records(
        catalogue, cells.build_note_cells(notes, note_types, by_text=by_text)
    )


def report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five date cells for every record that has a date."""
    catalogue = Catalogue(spark, data_dir)
    return _filter_existing_records(
        catalogue,
        cells.build_date_cells(catalogue.table("record_date"), catalogue.terms()),
    )


def report_notes_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four descriptive note cells, matching types by substring as the report does."""
    note_cells = _build_note_cells(
        Catalogue(spark, data_dir), _DESCRIPTIVE_TYPES, by_text=True
    )
    return note_cells.select(RECORD_KEY, *NOTE_COLUMNS)


def report_notes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four descriptive note cells, matching on declared type as edits do."""
    note_cells = _build_note_cells(
        Catalogue(spark, data_dir), _DESCRIPTIVE_TYPES, by_text=False
    )
    return note_cells.select(RECORD_KEY, *NOTE_COLUMNS)


def report_access_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four access cells for records where text matching finds an access note."""
    note_cells = _build_note_cells(
        Catalogue(spark, data_dir), (ACCESS_TYPE,), by_text=True
    )
    return note_cells.select(RECORD_KEY, *ACCESS_COLUMNS)


def extent_slots_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two extent slots as the report does, by concatenating and splitting each field."""
    catalogue = Catalogue(spark, data_dir)
    slots = cells.build_extent_cells(
        catalogue.table("record_extent"), catalogue.terms(), by_text=True
    )
    return _filter_existing_records(catalogue, slots)


def extent_slots_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's first two extents with their fields aligned, and the number omitted."""
    catalogue = Catalogue(spark, data_dir)
    extents = catalogue.table("record_extent")
    omitted_counts = extents.groupBy(RECORD_KEY).agg(
        F.greatest(F.count("*") - len(EXTENT_SLOTS), F.lit(0)).alias("omitted_extents")
    )
    slots = cells.build_extent_cells(extents, catalogue.terms(), by_text=False)
    return _filter_existing_records(catalogue, slots.join(omitted_counts, RECORD_KEY))


def _diff_cells(
    df: DataFrame, reported: dict[str, Column], actual: dict[str, Column]
) -> DataFrame:
    pairs = (
        F.struct(
            F.lit(name).alias("column_name"),
            reported[name].alias("reported"),
            actual[name].alias("actual"),
        )
        for name in reported
    )
    return df.select(RECORD_KEY, F.inline(F.array(*pairs))).filter(
        "NOT reported <=> actual"
    )


def report_distortions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells where the report's text-matched value differs from the actual value."""
    catalogue = Catalogue(spark, data_dir)
    extents = cells.collect_leading_extents(
        catalogue.table("record_extent"), catalogue.terms()
    )
    extent_diffs = _diff_cells(
        extents, cells.build_text_slots(), cells.build_aligned_slots()
    )

    notes = cells.filter_record_children(catalogue.for_parsing("record_note"))
    note_texts = (
        parse_notes(notes.filter(may_have_note_type(_DESCRIPTIVE_TYPES)))
        .groupBy(RECORD_KEY)
        .agg(
            cells.collect_note_texts(by_text=True).alias("by_text"),
            cells.collect_note_texts(by_text=False).alias("by_type"),
        )
    )
    note_diffs = _diff_cells(
        note_texts, *map(cells.descriptive_cells, ("by_text", "by_type"))
    )
    return _filter_existing_records(catalogue, extent_diffs.unionByName(note_diffs))
