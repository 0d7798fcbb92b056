"""Apply a record's edits using aggregations, with the same result as applying them sequentially.

Edits can be heavily skewed towards one record, so its rows are never sorted in a single task.
Two properties make that unnecessary. Whether an edit fails depends only on the record's initial
structure and a few earlier edits; and among writes that overwrite each other, only the first and
last affect the result. Both can be computed with ordinary aggregates.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.config import AccessNoteTemplate
from fondsmith.functions.json_values import json_text
from fondsmith.operators.access import standard_wording
from fondsmith.operators.overlay import apply_edits, parse_records
from fondsmith.operators.skew import join_repartitioned, skew_join
from fondsmith.template import EXTENT_SLOTS, NOTE_TYPES

_SLOTS = [f"extent_{slot}" for slot in EXTENT_SLOTS]

# Ids of the rows that claim a single-use part. In row order, each edit claims its single-use parts
# unless any of its parts is blocked or already claimed.
_CLAIMING_EDITS = """aggregate(
    filter(candidates, edit -> arrays_overlap(edit.parts, single_use)),
    struct(blocked AS closed, cast(array() AS array<bigint>) AS row_ids),
    (so_far, edit) -> if(arrays_overlap(edit.parts, so_far.closed), so_far, struct(
        concat(so_far.closed, array_intersect(edit.parts, single_use)) AS closed,
        array_append(so_far.row_ids, edit.row_id) AS row_ids))
).row_ids"""

# Scalar equivalent of each aggregate function for a single-row group.
_SINGLE_ROW_AGGREGATES = {
    "min": "{}",
    "max": "{}",
    "count": "bigint(isnotnull({}))",
    "collect_list": "array_compact(array({}))",
}


def _select_candidate_edits(edits: DataFrame) -> DataFrame:
    """Select each record's earliest edit per set of parts (at most 128 sets for seven parts).

    No later edit of the same parts can claim a single-use part. ``is_only_edit`` flags records
    with exactly one edit.
    """
    return (
        edits.groupBy("uri", "parts")
        .agg(F.min("row_id").alias("row_id"), F.count("*").alias("edits"))
        .groupBy("uri")
        .agg(
            F.sort_array(F.collect_list(F.struct("row_id", "parts"))).alias(
                "candidates"
            ),
            (F.sum("edits") == 1).alias("is_only_edit"),
        )
    )


def _derive_write_rules(edits: DataFrame, records: DataFrame) -> DataFrame:
    """Determine which parts of each record are ``blocked``, ``appending`` or ``single_use``.

    A note type is single-use when the record lacks it and has an untyped note: the first write
    appends a note, which is then the only note of its type and cannot be updated.
    """
    parsed = parse_records(
        join_repartitioned(records, _select_candidate_edits(edits), ["uri"])
    )
    single_use = F.expr("if(has_untyped, absent_types, array())")
    return parsed.withColumn("single_use", single_use).selectExpr(
        "uri",
        "members IS NOT NULL AS is_readable",
        "is_only_edit",
        "blocked",
        "single_use",
        f"{_CLAIMING_EDITS} AS claimants",
        f"""concat(
            if(size(dates) > 1, array('dates'), array()),
            coalesce(array_except(array{NOTE_TYPES}, concat(lone_types, absent_types)), array())
        ) AS appending""",
    )


def validate_in_order(
    edits: DataFrame, records: DataFrame, max_edits_per_uri: int | None = None
) -> DataFrame:
    """Add the ``status`` each edit would have if all were applied in ``row_id`` order.

    The status is 'applied', 'failed', 'unreadable' or 'not_found'. ``max_edits_per_uri`` is an
    upper bound on edits per record, passed to :func:`skew_join`.
    """
    rules = _derive_write_rules(edits, records)
    return skew_join(
        edits, rules, "uri", ["row_id"], "left", max_edits_per_uri
    ).selectExpr(
        *edits.columns,
        "appending",
        "is_only_edit",
        """CASE WHEN is_readable IS NULL THEN 'not_found'
                WHEN NOT is_readable THEN 'unreadable'
                WHEN array_contains(claimants, row_id) THEN 'applied'
                WHEN arrays_overlap(parts, concat(blocked, single_use)) THEN 'failed'
                ELSE 'applied' END AS status""",
    )


def _with_sort_key(value: str, step: str = "0") -> str:
    """Build SQL for a write struct that sorts by ``row_id``, then by position within the row."""
    return f"struct(row_id, {step} AS step, {value} AS value)"


def _extract_writes(validated_edits: DataFrame) -> DataFrame:
    """Extract each row's overwrites, one column per target, and its appended date and notes."""

    def overwrite_expr(name: str, value: str) -> str:
        is_overwrite = f"is_applied AND NOT array_contains(appending, '{name}') AND {value} IS NOT NULL"
        step = NOTE_TYPES.index(name) + 1 if name in NOTE_TYPES else 0
        return (
            f"if({is_overwrite}, {_with_sort_key(value, str(step))}, NULL) AS `{name}`"
        )

    def note_expr(note_type: str) -> str:
        return f"get(new_notes, int(array_position(new_notes.type, '{note_type}')) - 1)"

    note = _with_sort_key("note", f"int(array_position(array{NOTE_TYPES}, note.type))")
    rows = validated_edits.filter("status IN ('applied', 'failed')")
    return rows.selectExpr("*", "status = 'applied' AS is_applied").selectExpr(
        "uri",
        "row_id",
        "is_applied",
        *(overwrite_expr(name, name) for name in ("new_title", *_SLOTS)),
        overwrite_expr("dates", "get(new_dates, 0)"),
        *(overwrite_expr(note_type, note_expr(note_type)) for note_type in NOTE_TYPES),
        f"""if(is_applied AND array_contains(appending, 'dates') AND size(new_dates) > 0,
            {_with_sort_key("new_dates[0]")}, NULL) AS appended_date""",
        f"""if(is_applied AND arrays_overlap(appending, new_notes.type),
            transform(filter(new_notes, note -> array_contains(appending, note.type)),
                      note -> {note}), NULL) AS appended_notes""",
    )


def _build_merge_exprs(agg: Callable[[str, str], str]) -> list[str]:
    """Build SQL expressions to merge writes. ``agg(function, value)`` renders each aggregate."""

    def sorted_writes_expr(name: str, overwrites: list[str], appended: str) -> str:
        distinct_writes = f"array_distinct(array_compact(array({', '.join(dict.fromkeys(overwrites))})))"
        return f"sort_array(concat({distinct_writes}, {appended})).value AS {name}"

    first_and_last_notes = [
        agg(function, note_type)
        for note_type in NOTE_TYPES
        for function in ("min", "max")
    ]
    return [
        f"{agg('count', 'nullif(is_applied, false)')} AS newly_applied",
        f"{agg('count', 'nullif(is_applied, true)')} AS newly_failed",
        f"{agg('max', 'row_id')} AS newest_row_id",
        f"({agg('max', 'new_title')}).value AS new_title",
        *(f"{agg('min', name)} AS first_{name}" for name in _SLOTS),
        *(f"{agg('max', name)} AS last_{name}" for name in _SLOTS),
        sorted_writes_expr(
            "new_dates", [agg("max", "dates")], agg("collect_list", "appended_date")
        ),
        sorted_writes_expr(
            "new_notes",
            first_and_last_notes,
            f"flatten({agg('collect_list', 'appended_notes')})",
        ),
    ]


def _merge_edits(validated_edits: DataFrame, after_each_row: bool) -> DataFrame:
    """Aggregate row counts and effective writes per parseable record, or cumulatively per row.

    Only appended writes are collected, and all of those end up in the record. Records with a single
    edit use scalar expressions instead of aggregates, avoiding a sort and shuffle.
    """
    over_clause = " OVER (PARTITION BY uri ORDER BY row_id)" if after_each_row else ""
    multi_edit_exprs = _build_merge_exprs(
        lambda function, value: f"{function}({value}){over_clause}"
    )
    multi_edit_writes = _extract_writes(validated_edits.filter("NOT is_only_edit"))
    if after_each_row:
        merged = multi_edit_writes.selectExpr("uri", *multi_edit_exprs)
    else:
        merged = multi_edit_writes.groupBy("uri").agg(*map(F.expr, multi_edit_exprs))
    single_edit_exprs = _build_merge_exprs(
        lambda function, value: _SINGLE_ROW_AGGREGATES[function].format(value)
    )
    return merged.unionByName(
        _extract_writes(validated_edits.filter("is_only_edit")).selectExpr(
            "uri", *single_edit_exprs
        )
    )


def init_running_totals(records: DataFrame) -> DataFrame:
    """Initialize the running totals ``applied_rows`` and ``failed_rows`` to zero."""
    return records.selectExpr("*", "0L AS applied_rows", "0L AS failed_rows")


def apply_in_order(
    validated_edits: DataFrame,
    records: DataFrame,
    template: AccessNoteTemplate,
    *,
    after_each_row: bool = False,
) -> DataFrame:
    """Apply edits from :func:`validate_in_order` and return each parseable record's final state.

    ``records`` are fetched records with their ``subject`` and the running totals ``applied_rows``
    and ``failed_rows``. Each applied row increments the version. ``after_each_row`` returns the
    state after every row instead; only that mode sorts a record's rows in a single task.
    """
    # If the extent list is empty, a write to slot 2 before any write to slot 1 goes into slot 1.
    is_promoted = """(size(extents) = 0 AND first_extent_2 IS NOT NULL
        AND coalesce(first_extent_2.row_id < first_extent_1.row_id, true))"""
    joined = join_repartitioned(
        _merge_edits(validated_edits, after_each_row), records, ["uri"]
    )
    merged = parse_records(joined).selectExpr(
        "*",
        f"coalesce(last_extent_1, if({is_promoted}, first_extent_2, NULL)).value AS extent_1",
        f"""if({is_promoted} AND last_extent_2.row_id = first_extent_2.row_id, NULL,
            last_extent_2.value) AS extent_2""",
    )
    return apply_edits(merged, standard_wording(template), only_if="true").selectExpr(
        "uri",
        "resource_uri",
        "applied_rows + newly_applied AS applied_rows",
        "failed_rows + newly_failed AS failed_rows",
        "newest_row_id AS last_row_id",
        "int(lock_version + newly_applied) AS lock_version",
        f"{json_text('edited')} AS record_json",
    )
