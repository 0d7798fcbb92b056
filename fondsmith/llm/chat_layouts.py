"""Normalize chat records from multiple JSON layouts into canonical turns.

A record's schema fingerprint is a hash of its nested field paths. Each distinct fingerprint is
matched once against declarative layouts, and records are then converted using the matched layout.
Adding a layout only requires a declaration, with no new parsing code.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.frames import nest_columns, stage_lookup_table, unnest_columns
from fondsmith.llm.words import map_texts
from fondsmith.operators.skew import spread

TURNS_TYPE = "array<struct<role string, text string>>"
_TURNS_ARROW_TYPE = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _value_at(record, path: str):
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def _as_text(value) -> str:
    """Convert to text: null is empty, content parts are joined, other non-strings become JSON."""
    if isinstance(value, list):
        return "".join(map(_as_text, value))
    if isinstance(value, dict) and "text" in value:
        return _as_text(value["text"])
    if value is not None and not isinstance(value, str):
        value = json.dumps(value, ensure_ascii=False)
    return (value or "").encode(errors="replace").decode()


@dataclass(frozen=True)
class SingleTurnSpec:
    """Extracts one fixed-role turn from ``path``, appending the value at ``context`` if present."""

    role: str
    path: str
    context: str | None = None
    optional: bool = False

    def required_paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        text = _as_text(_value_at(record, self.path))
        if self.context and (context := _as_text(_value_at(record, self.context))):
            text = f"{text}\n\n{context}"
        if text or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class TurnListSpec:
    """Extracts one turn per element of the list at ``path``; ``roles`` maps speakers to roles."""

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        elements = _value_at(record, self.path)
        for element in elements if isinstance(elements, list) else []:
            speaker = _as_text(_value_at(element, self.role))
            yield self.roles.get(speaker, speaker), _as_text(
                _value_at(element, self.text)
            )


Layouts = Mapping[str, Sequence[SingleTurnSpec | TurnListSpec]]

_SYSTEM_TURN = SingleTurnSpec("system", "system", optional=True)

# Common layouts of chat and instruction data. The first matching layout takes precedence.
LAYOUTS: Layouts = {
    "messages": (_SYSTEM_TURN, TurnListSpec("messages", "role", "content")),
    "speakers": (
        _SYSTEM_TURN,
        TurnListSpec(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ),
    "dialogue": (TurnListSpec("dialogue.turns", "author.role", "body.text"),),
    "instruction": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", "instruction", "input"),
        SingleTurnSpec("assistant", "output"),
    ),
    "context": (
        SingleTurnSpec("user", "instruction", "context"),
        SingleTurnSpec("assistant", "response"),
    ),
    "completion": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", "prompt"),
        SingleTurnSpec("assistant", "completion"),
    ),
    "question": (
        _SYSTEM_TURN,
        SingleTurnSpec("user", "question"),
        SingleTurnSpec("assistant", "answer"),
    ),
}


def _iter_field_paths(value, prefix: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, member in value.items():
            yield (path := f"{prefix}.{name}" if prefix else name)
            yield from _iter_field_paths(member, path)
    elif isinstance(value, list):
        for element in value:
            yield from _iter_field_paths(element, f"{prefix}[]")


def _infer_schema(text: str) -> list[str]:
    try:
        return sorted(map(_as_text, set(_iter_field_paths(json.loads(text)))))
    except (ValueError, RecursionError):
        return []


def _infer_schemas(texts: pa.Array) -> pa.Array:
    return pa.array(
        [_infer_schema(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )


def _with_schema_fingerprint(records: DataFrame) -> DataFrame:
    nested = nest_columns(
        records, paths=map_texts(F.col("record"), _infer_schemas, "array<string>")
    )
    return nested.withColumn("fingerprint", F.xxhash64("paths"))


def profile_schemas(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Return the ``paths``, ``records`` count and matched ``layout`` (if any) per ``fingerprint``."""

    def match_layout(name: str, specs: Sequence[SingleTurnSpec | TurnListSpec]):
        required = F.lit([path for spec in specs for path in spec.required_paths()])
        return F.when(F.size(F.array_except(required, "paths")) == 0, name)

    layout = F.coalesce(*(match_layout(name, specs) for name, specs in layouts.items()))
    schemas = _with_schema_fingerprint(records).groupBy("fingerprint", "paths")
    return schemas.agg(F.count("*").alias("records")).withColumn("layout", layout)


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` (``role``, ``text``) from the JSON ``record``.

    The fingerprint is independent of field order, values and list lengths. Fields not in the layout
    are ignored. Null or missing roles and texts become empty strings, and texts are never
    truncated. Null, malformed and unmatched records are kept with null ``layout`` and ``turns``.
    Duplicate rows are converted independently, and empty input produces empty output. Other
    columns are preserved unless their names collide with an output column.
    """

    def convert_batch(texts: pa.Array, layout_names: pa.Array) -> pa.Array:
        def extract_turns(text: pa.Scalar, name: str) -> list[tuple[str, str]]:
            record = json.loads(text.as_py())
            return [turn for spec in layouts[name] for turn in spec.turns(record)]

        pairs = zip(texts, layout_names.to_pylist())
        return pa.array(
            [extract_turns(text, name) if name else None for text, name in pairs],
            _TURNS_ARROW_TYPE,
        )

    profile = profile_schemas(records, layouts)
    layout_lookup, _ = stage_lookup_table(
        profile.filter("layout IS NOT NULL").select("fingerprint", "layout")
    )
    converted = (
        _with_schema_fingerprint(records)
        .join(layout_lookup, "fingerprint", "left")
        .withColumn(
            "turns", F.arrow_udf(convert_batch, TURNS_TYPE)("row.record", "layout")
        )
    )
    return unnest_columns(converted, "fingerprint", "layout", "turns")


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into canonical ``turns`` per ``conv_id``.

    Turns are sorted by ``turn`` ascending (nulls last), then by role and text. Null roles and texts
    become empty strings, duplicate rows become separate turns, and rows with a null id form one
    conversation. Texts are never truncated, so a conversation must fit in one row. Other columns
    are ignored. Empty input produces empty output.
    """
    turn = "struct(turn IS NULL, turn, coalesce(role, '') AS role, coalesce(text, '') AS text)"
    turns = f"transform(sort_array(collect_list({turn})), one -> struct(one.role, one.text))"
    return spread(df, "conv_id").groupBy("conv_id").agg(F.expr(turns).alias("turns"))
