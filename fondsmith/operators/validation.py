"""Validation rules that a record must pass to be accepted by the catalogue."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.periods import period_start_date, period_end_date

_REPOSITORY_PATTERN = "/repositories/[0-9]+"
FORMAT_PATTERNS = {
    "number": r"[0-9]+(\.[0-9]+)?",
    "repository": _REPOSITORY_PATTERN,
    "resource": f"{_REPOSITORY_PATTERN}/resources/[0-9]+",
    "record": f"{_REPOSITORY_PATTERN}/archival_objects/[0-9]+",
    "digital_object": f"{_REPOSITORY_PATTERN}/digital_objects/[0-9]+",
}


@dataclass(frozen=True)
class Member:
    """Rule for a string field. ``required`` is a SQL predicate; ``{0}`` is the parent struct."""

    name: str
    required: str = "false"
    form: str | None = None
    term_list: str | None = None
    is_period: bool = False
    not_before: str | None = None


@dataclass(frozen=True)
class ArrayRule:
    """Rules for the elements of an array field. A rule named '' targets a string element itself."""

    name: str
    rules: Sequence["Member | Each"]


ALWAYS = "true"

RECORD_RULES = (
    Member("title", required="coalesce(array_size({0}.dates), 0) = 0"),
    Member("level", ALWAYS, term_list="level"),
    Member("repository.ref", ALWAYS, form="repository"),
    Member("resource.ref", ALWAYS, form="resource"),
    Member("parent.ref", form="record"),
    ArrayRule(
        "extents",
        (
            Member("number", ALWAYS, form="number"),
            Member("portion", ALWAYS, term_list="extent_portion"),
            Member("extent_type", ALWAYS, term_list="extent_type"),
        ),
    ),
    ArrayRule(
        "dates",
        (
            Member("expression", required="concat_ws('', {0}.begin, {0}.end) = ''"),
            Member("begin", is_period=True),
            Member("end", is_period=True, not_before="begin"),
            Member("date_type", ALWAYS, term_list="date_type"),
            Member("label", ALWAYS, term_list="date_label"),
        ),
    ),
    ArrayRule(
        "notes",
        (
            Member("type", ALWAYS),
            ArrayRule(
                "subnotes",
                (Member("content", required="{0}.jsonmodel_type <=> 'note_text'"),),
            ),
            Member("rights_restriction.begin", is_period=True),
            Member(
                "rights_restriction.end",
                is_period=True,
                not_before="rights_restriction.begin",
            ),
            ArrayRule(
                "rights_restriction.local_access_restriction_type",
                (Member("", ALWAYS, term_list="restriction_type"),),
            ),
        ),
    ),
    ArrayRule(
        "instances",
        (
            Member("instance_type", ALWAYS),
            Member(
                "digital_object.ref",
                required="{0}.instance_type <=> 'digital_object'",
                form="digital_object",
            ),
        ),
    ),
)


def _sql_literal(text: str | None) -> str:
    return "string(NULL)" if text is None else f"'{text}'"


def _rule_values_sql(
    rules: Sequence[Member | ArrayRule], parent: str, path: str, depth: int = 0
) -> str:
    """Build SQL for an array of all values to validate, each with its path and constraints."""

    def iter_array_exprs() -> Iterator[str]:
        for rule in rules:
            value = ".".join(filter(None, (parent, rule.name)))
            field_path = (
                f"{path} || '/{rule.name.replace('.', '/')}'" if rule.name else path
            )
            if isinstance(rule, ArrayRule):
                element, index = f"element{depth}", f"at{depth}"
                nested_sql = _rule_values_sql(
                    rule.rules, element, f"{field_path} || '/' || {index}", depth + 1
                )
                transform_sql = (
                    f"transform({value}, ({element}, {index}) -> {nested_sql})"
                )
                yield f"coalesce(flatten({transform_sql}), array())"
                continue
            start = f"{parent}.{rule.not_before}" if rule.not_before else "string(NULL)"
            yield f"""array(struct(
                {field_path} AS member_path, coalesce({value}, '') AS value,
                {rule.required.format(parent)} AS required, {_sql_literal(rule.form)} AS form,
                {_sql_literal(rule.term_list)} AS list_name, {rule.is_period} AS is_period,
                {start} AS start))"""

    return f"concat({', '.join(iter_array_exprs())})"


def violations(records: DataFrame, terms: DataFrame) -> DataFrame:
    """Validate the parsed document in the ``record`` column and return one row per violation.

    All other columns are passed through, and ``member_path``, ``value`` and ``rule`` are added.
    """
    passthrough_columns = [name for name in records.columns if name != "record"]
    root_path = "''"
    values = records.selectExpr(
        *passthrough_columns,
        f"inline({_rule_values_sql(RECORD_RULES, 'record', root_path)})",
    )
    valid_terms = terms.selectExpr("list_name", "term AS value", "true AS is_term")

    value = F.col("value")
    rule = F.when(value == "", F.when(F.col("required"), "required"))
    for format_name, pattern in FORMAT_PATTERNS.items():
        rule = rule.when(
            (F.col("form") == format_name) & ~value.rlike(rf"\A{pattern}\z"),
            "malformed",
        )
    rule = (
        rule.when(F.expr("list_name IS NOT NULL AND is_term IS NULL"), "unknown_term")
        .when(F.col("is_period") & period_start_date(value).isNull(), "invalid_date")
        .when(period_start_date("start") > period_end_date(value), "ends_before_begin")
    )
    validated = values.join(valid_terms, ["list_name", "value"], "left").withColumn(
        "rule", rule
    )
    return validated.filter("rule IS NOT NULL").select(
        *passthrough_columns, "member_path", "value", "rule"
    )
