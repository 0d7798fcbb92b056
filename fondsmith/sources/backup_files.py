"""Parse legacy backup files, which contain concatenated JSON objects with no delimiter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fondsmith.functions.json_values import (
    is_readable,
    json_text,
    parse_valid_json,
    preserve_number_precision,
)
from fondsmith.operators.staging import with_column_evaluated_once

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"

# Within an object, a closing brace outside strings is always followed by a comma or another
# closing bracket. Any other such brace ends a fragment. Only outer whitespace is left uncaptured.
_FRAGMENT_PATTERN = rf'\G{_WHITESPACE_PATTERN}((?!\z)(?:[^"}}]++|"(?:[^"\\]++|\\(?s:.)?)*+"?|\}}(?={_WHITESPACE_PATTERN}[,\]}}]))*+\}}?)'


def split_copies(files: DataFrame) -> DataFrame:
    """Return one row per complete object before a file's first parse error, numbered by ``copy_no``.

    A file with no such objects yields one row with a null ``record_json``. ``file_damaged``
    indicates whether any text was left unparsed.
    """
    validity_flags = F.expr(f"transform(pieces, piece -> {is_readable('piece')})")
    split_files = files.withColumn(
        "pieces", F.regexp_extract_all("file_text", F.lit(_FRAGMENT_PATTERN), 1)
    )
    fragments = with_column_evaluated_once(
        split_files, "first_bad", F.array_position(validity_flags, False)
    ).selectExpr(
        "file_path",
        "written_at",
        "first_bad",
        "first_bad > 0 AS file_damaged",
        """posexplode_outer(if(first_bad > 0, slice(pieces, 1, int(first_bad)), pieces))
            AS (at, piece)""",
    )
    # The first malformed fragment may start with a complete object, which lenient parsing recovers.
    leading_object_sql = f"if(startswith(piece, '{{'), try_parse_json({preserve_number_precision('piece')}), NULL)"
    parsed_object = F.expr(
        f"if(at + 1 = first_bad, {leading_object_sql}, {parse_valid_json('piece')})"
    )
    return (
        with_column_evaluated_once(fragments, "copy", parsed_object)
        .filter("copy IS NOT NULL OR coalesce(at, 0) = 0")
        .selectExpr(
            "file_path",
            "written_at",
            "at + 1 AS copy_no",
            "try_variant_get(copy, '$.uri', 'string') AS uri",
            """if(try_variant_get(copy, '$.error') IS NOT NULL, 'error',
                  try_variant_get(copy, '$.jsonmodel_type', 'string')) AS kind""",
            "file_damaged",
            f"{json_text('copy')} AS record_json",
        )
    )
