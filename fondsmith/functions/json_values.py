"""Strict parsing and lossless editing of JSON objects.

Records have an open schema: edits must preserve unknown members. An object is therefore
represented as a map from member name to VARIANT, and only modified members are rebuilt.

The helpers take and return SQL strings. The expressions are deeply nested, and Spark parses one
string many times faster than PySpark builds the same tree through individual Column calls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OBJECT_TYPE = "map<string, variant>"
JSON_ARRAY_TYPE = "array<variant>"

_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}', 'maxNestingDepth', '{_UNLIMITED}',
    'columnNameOfCorruptRecord', 'error')"""

# Values that VARIANT cannot represent are parsed as tag-prefixed strings and serialized verbatim.
# Quotes and backslashes inside them are replaced with placeholders.
_VERBATIM_TAG = "verbatim-c1f09a7e5b3d:"
_QUOTE = f"{_VERBATIM_TAG}q"
_BACKSLASH = f"{_VERBATIM_TAG}b"
_STRING = r'"(?:[^"\\]++|\\.)*+"'

# VARIANT rounds numbers with more than 38 digits and stores those with an exponent as doubles.
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_UNSAFE_NUMBER = r"-?(?:[0-9.]{39}|[0-9.]{16,}+[eE]|[0-9.]++[eE][+-]?[0-9]{3})"
_UNSAFE_NUMBER_PREFILTER = r"[0-9](?:[0-9.]{38}|[eE][+-]?[0-9])"
_SAFE_TOKEN = rf'[^"0-9-]++|{_STRING}|(?!{_UNSAFE_NUMBER})[0-9eE.+-]++'
_UP_TO_UNSAFE_NUMBER = rf"\G((?:{_SAFE_TOKEN})*+)({_NUMBER})(?=\s*[,\]}}])"

# VARIANT is built and serialized recursively, so its nesting depth is capped.
_MAX_DEPTH = 500
_DEEP_NESTING_PREFILTER = rf"^(?:[^\[{{]*+[\[{{]){{{_MAX_DEPTH}}}+"
_UP_TO_BRACKET = rf'\G(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'


def _tag_unsafe_numbers(text: str) -> str:
    return f"""regexp_replace({text}, r'{_UP_TO_UNSAFE_NUMBER}', '$1"{_VERBATIM_TAG}$2"')"""


def _tag_deep_containers(text: str) -> str:
    """Build SQL that replaces containers nested deeper than ``_MAX_DEPTH`` with tagged strings.

    Requires valid JSON. One pass over the brackets finds the byte offsets crossing that depth.
    """
    is_opening = "right(run, 1) IN ('[', '{')"
    end_offset = "walk.offset + octet_length(run)"
    segment = f"string(substring(binary({text}), walk.cuts[n] + 1, cut - walk.cuts[n]))"
    minified = rf"regexp_replace({segment}, r'({_STRING})|\s++', '$1')"
    escaped = (
        f"""replace(replace({minified}, '"', '{_QUOTE}'), chr(92), '{_BACKSLASH}')"""
    )
    return f"""aggregate(
        regexp_extract_all({text}, r'{_UP_TO_BRACKET}', 0),
        struct(0 AS depth, 0 AS offset, array(0) AS cuts),
        (walk, run) -> struct(
            walk.depth + if({is_opening}, 1, -1) AS depth,
            {end_offset} AS offset,
            if(walk.depth + int({is_opening}) = {_MAX_DEPTH + 1},
               array_append(walk.cuts, {end_offset} - int({is_opening})), walk.cuts) AS cuts),
        walk -> array_join(
            transform(
                array_append(slice(walk.cuts, 2, size(walk.cuts)), octet_length({text})),
                (cut, n) -> if(n % 2 = 0, {segment}, '"{_VERBATIM_TAG}' || {escaped} || '"')),
            ''))"""


def preserve_number_precision(text: str) -> str:
    """Build SQL that prepares JSON for VARIANT so numbers round-trip through :func:`json_text`."""
    return f"if({text} RLIKE r'{_UNSAFE_NUMBER_PREFILTER}', {_tag_unsafe_numbers(text)}, {text})"


def _prepare_for_variant(text: str, is_valid: str = "true") -> str:
    """Like :func:`preserve_number_precision`, but supports any nesting depth.

    Tagged content bypasses parser validation, so deeply nested JSON is null unless ``is_valid``.
    """
    return f"""CASE
        WHEN octet_length({text}) <= {2 * _MAX_DEPTH} OR {text} NOT RLIKE r'{_DEEP_NESTING_PREFILTER}'
            THEN {preserve_number_precision(text)}
        WHEN {is_valid} THEN {_tag_unsafe_numbers(_tag_deep_containers(text))} END"""


def json_text(value: str, options: str = "") -> str:
    """Build SQL that serializes a value as compact JSON. VARIANT members are sorted by key."""
    serialized = f"to_json({value}, {options})" if options else f"to_json({value})"
    untagged = f"""regexp_replace({serialized}, '"{_VERBATIM_TAG}([^"]*)"', '$1')"""
    return f"""replace(replace({untagged}, '{_QUOTE}', '"'), '{_BACKSLASH}', chr(92))"""


def json_type(variant: str) -> str:
    """Build SQL for the JSON type: 'object', 'array', 'string', 'number', 'boolean' or 'null'.

    The casts do not inspect members, and only tagged values need to be serialized.
    """
    scalar_types = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"
    type_by_first_char = """map(
        '{', 'object', '[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null')"""
    return f"""CASE
        WHEN try_cast({variant} AS struct<>) IS NOT NULL THEN 'object'
        WHEN try_cast({variant} AS array<struct<>>) IS NOT NULL THEN 'array'
        WHEN startswith(string({variant}), '{_VERBATIM_TAG}')
            THEN coalesce({type_by_first_char}[left({json_text(variant)}, 1)], 'number')
        ELSE coalesce({scalar_types}[schema_of_variant({variant})], 'number') END"""


def parse_valid_json(text: str, schema: str = "variant") -> str:
    """Build SQL that parses a known-valid JSON object or array of any length and depth."""
    return f"get(from_json('[' || {_prepare_for_variant(text)} || ']', 'array<{schema}>', {_STRICT_JSON_OPTIONS}), 0)"


def parse_enveloped(text: str, schema: str) -> str:
    """Build SQL that parses JSON wrapped in an envelope, for use with :func:`unwrap_envelope`.

    Spark's parsers stop after the first value and ignore trailing content. The end of the envelope
    is only reached if nothing but whitespace follows that value. The envelope ends with a hash of
    the input, so the input cannot forge the closing sequence.
    """
    checksum = f"xxhash64({text})"
    payload = (
        _prepare_for_variant(text, is_readable(text)) if "variant" in schema else text
    )
    envelope = f"""concat('{{"items":[', {payload}, ',null],"seal":', string({checksum}), '}}')"""
    fields = f"items array<{schema}>, seal bigint, error string"
    return f"struct(from_json({envelope}, '{fields}', {_STRICT_JSON_OPTIONS}) AS read, {checksum} AS seal)"


def unwrap_envelope(envelope: str) -> str:
    """Build SQL that extracts the parsed object, or null unless the input was exactly one object."""
    parsed = f"{envelope}.read"
    is_complete = f"{parsed}.seal = {envelope}.seal AND {parsed}.error IS NULL"
    return f"if({is_complete} AND array_size({parsed}.items) = 2, get({parsed}.items, 0), NULL)"


def is_readable(text: str) -> str:
    """Build SQL that checks for exactly one JSON object, skipping its members without recursion."""
    envelope = parse_enveloped(text, "struct<>")
    return f"exists(array({envelope}), one -> {unwrap_envelope('one')} IS NOT NULL)"


def value_at(variant: str, path: str, data_type: str = "variant") -> str:
    """Build SQL for the value at a path. As a VARIANT, JSON null differs from a missing member."""
    return f"try_variant_get({variant}, '$.{path}', '{data_type}')"


def _struct(members: dict[str, str]) -> str:
    return f"struct({', '.join(f'{value} AS `{name}`' for name, value in members.items())})"


def json_object(**members: str) -> str:
    """Build SQL that creates a VARIANT object from one SQL expression per member."""
    return f"to_variant_object({_struct(members)})"


def json_object_omitting_nulls(**members: str) -> str:
    """Like :func:`json_object`, but omits null members."""
    return f"parse_json(to_json({_struct(members)}, map('ignoreNullFields', 'true')))"


def set_json_members(members: str, **changes: str) -> str:
    """Build SQL that upserts VARIANT values into a member map and returns a VARIANT object.

    A null change is a no-op: an existing member is unchanged and a missing one is not added.
    """
    pairs = ", ".join(f"'{name}', {value}" for name, value in changes.items())
    updates = f"map_filter(map({pairs}), (name, value) -> value IS NOT NULL)"
    merged = (
        f"map_zip_with({members}, {updates}, (name, old, new) -> coalesce(new, old))"
    )
    return f"to_variant_object({merged})"


def canonical_json(container: str) -> Column:
    """Serialize a map or array of VARIANTs as compact JSON with sorted keys.

    Equal JSON values produce identical strings, so this is also used for equality comparisons.
    """
    return F.expr(json_text(f"to_variant_object({container})"))
