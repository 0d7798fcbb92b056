"""Render canonical turns as training text with a loss mask, and parse that text back into turns."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fondsmith.llm.frames import nest_columns, unnest_columns
from fondsmith.llm.words import counts_to_offsets


def _cumulative_sums(lists: pa.Array) -> pa.Array:
    counts = pc.list_value_length(lists).fill_null(0).to_numpy()
    offsets = counts_to_offsets(counts)
    prefix_sums = counts_to_offsets(lists.flatten().to_numpy())
    per_list_sums = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], counts)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), per_list_sums)


def _extract_span_text(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def concat_spans(text: str, spans: Iterable[dict]) -> str:
        return "".join(text[span["start"] : span["end"]] for span in spans)

    pairs = zip(texts.to_pylist(), span_lists.to_pylist())
    return pa.array(
        [text and concat_spans(text, spans) for text, spans in pairs], pa.string()
    )


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Within roles and texts, these delimiters and the ``reserved`` strings are escaped with a
    backslash after their first character, and backslashes are doubled. This prevents turn
    injection and is reversible.
    """

    turn_start: str = "<|turn|>"
    role_end: str = "<|text|>"
    turn_end: str = "</s>"
    # Control strings from widely used templates, which tokenizers may map to special token ids.
    reserved: tuple[str, ...] = (
        "<s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|startoftext|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        for control in self.controls:
            suffixes = tuple(control[i:] for i in range(1, len(control)))
            if (
                not suffixes
                or "\\" in control
                or any(c.startswith(suffixes) for c in self.controls)
            ):
                raise ValueError(
                    f"{control!r} is too short, has a backslash or overlaps another"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def escaped(self, text: Column) -> Column:
        text = F.coalesce(text, F.lit(""))
        for control in ("\\", *self.controls):
            text = F.replace(
                text, F.lit(control), F.lit(f"{control[0]}\\{control[1:]}")
            )
        return text

    def unescaped(self, text: Column) -> Column:
        restored = F.regexp_replace(text, r"(?s)\\(.)", "$1")
        return F.when(text.contains("\\"), restored).otherwise(text)

    def parsed(self, formatted: Column) -> Column:
        """Parse formatted text back into its original turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            role = F.substring_index(rendered_turn, self.role_end, 1)
            body = F.substring_index(rendered_turn, self.role_end, -1)
            text = F.substring_index(body, self.turn_end, 1)
            return F.struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        rendered_turns = F.split(formatted, re.escape(self.turn_start))
        return F.transform(
            F.filter(rendered_turns, lambda part: part != ""), parse_turn
        )

    def trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the concatenated, unescaped text covered by the loss spans."""
        return self.unescaped(
            F.arrow_udf(_extract_span_text, "string")(formatted, loss_spans)
        )


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    train_turn_end: bool = False,
) -> DataFrame:
    """Render ``turns`` as ``formatted`` and add the loss mask ``loss_spans`` (``start``, ``end``).

    Each span covers the text of one ``trained_role`` turn, in code points with an exclusive end.
    With ``train_turn_end`` it includes the end-of-turn marker, which teaches the model to stop.

    Null roles and texts become empty strings, and empty text gets an empty span. Turns are never
    truncated, merged or reordered, regardless of length or role order. Empty ``turns`` produce an
    empty string, and null ``turns`` produce null. Duplicate rows are rendered independently, and
    empty input produces empty output. Other columns are preserved unless their names collide with
    an output column.
    """

    def render_turn(turn: Column) -> Column:
        start = F.lit(template.turn_start)
        end = F.lit(template.role_end)
        return F.struct(
            F.concat(start, template.escaped(turn["role"]), end).alias("head"),
            F.concat(template.escaped(turn["text"]), F.lit(template.turn_end)).alias(
                "body"
            ),
            turn["role"].eqNullSafe(trained_role).alias("trained"),
        )

    def build_loss_span(part: Column, end: Column) -> Column:
        excluded_chars = 0 if train_turn_end else len(template.turn_end)
        bounds = (end - F.length(part["body"])).alias("start"), (
            end - excluded_chars
        ).alias("end")
        return F.when(part["trained"], F.struct(*bounds))

    texts = F.transform("parts", lambda part: F.concat(part["head"], part["body"]))
    end_offsets = F.arrow_udf(_cumulative_sums, "array<long>")(
        F.transform(texts, lambda t: F.length(t))
    )
    nested = nest_columns(chats, parts=F.transform("turns", render_turn)).withColumn(
        "ends", end_offsets
    )
    output_columns = {
        "formatted": F.array_join(texts, ""),
        "loss_spans": F.array_compact(F.zip_with("parts", "ends", build_loss_span)),
    }
    return unnest_columns(nested.withColumns(output_columns), *output_columns)
