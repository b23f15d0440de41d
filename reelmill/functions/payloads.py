"""Encode and decode the JSON payloads of event messages."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_UNESCAPED_STRING = r'"[^"\\\x00-\x1f]*+"'
# Resume at the previous match, consume string literals and non-numeric text, then capture a number.
_NEXT_NUMBER = rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_JSON_NUMBER})'


@cache
def decode_payload(column: str, fields: tuple[str, ...]) -> Column:
    """Extract the given top-level JSON fields as an array of strings.

    Returns null unless the payload is a single, complete JSON object. Missing fields are null, and
    non-string values are returned as JSON text.

    Producers almost always send exactly these fields, in order, as strings without escapes. A fast
    path splits such payloads on quotes, which is several times faster than the JSON parser.
    """
    payload = F.col(column)
    fields_pattern = ", ?".join(f'"{field}": ?{_UNESCAPED_STRING}' for field in fields)
    fast_path_values = (
        F.substring_index(F.substring_index(payload, '"', 4 * position), '"', -1)
        for position in range(1, len(fields) + 1)
    )
    use_fast_path = payload.rlike(rf"\A\{{{fields_pattern}\}}\z")
    return F.when(use_fast_path, F.array(*fast_path_values)).otherwise(
        _parse_object(payload, fields)
    )


def encode_payload(fields: Mapping[str, Column]) -> Column:
    """Serialize the given fields as a JSON object, omitting null values."""
    return F.to_json(F.struct(*(value.alias(name) for name, value in fields.items())))


def _parse_object(payload: Column, fields: tuple[str, ...]) -> Column:
    """Decode an arbitrary payload with the JSON parser.

    ``from_json`` stops at the end of the first object, so it accepts trailing garbage and
    concatenated objects. To reject these, the payload is parsed as the first element of an array
    whose second element must be a sentinel: the payload's own hash, which it cannot contain.

    The parser also reformats numbers, turning ``12345678.0`` into ``1.2345678E7``, which is not a
    valid id. Numeric fields are therefore read from a second parse with all numbers quoted.
    """
    schema = f"array<struct<{', '.join(f'{field}: string' for field in fields)}>>"
    sentinel = F.sha2(payload, 256)

    def parse_with_sentinel(text: Column) -> Column:
        wrapped = F.concat(
            F.lit("["), text, F.lit(f',{{"{fields[0]}":"'), sentinel, F.lit('"}]')
        )
        return F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)

    def extract_fields(parsed: Column) -> Column:
        body = F.get(parsed[0], 0)
        trailer = F.get(parsed[0], 1)
        quoted_body = F.get(parsed[1], 0)
        is_valid = (
            (F.size(parsed[0]) == 2)
            & body.isNotNull()
            & (trailer[fields[0]] == sentinel)
        )
        values = (
            F.when(body[field].rlike(r"\A[\[{]"), body[field]).otherwise(
                quoted_body[field]
            )
            for field in fields
        )
        return F.when(is_valid, F.array(*values))

    variants = F.array(payload, F.regexp_replace(payload, _NEXT_NUMBER, '$1"$2"'))
    # Bind the result through a one-element array so it can be reused without being parsed again.
    return F.transform(
        F.array(F.transform(variants, parse_with_sentinel)), extract_fields
    )[0]
