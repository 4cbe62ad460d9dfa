"""JSON expressions over landed payload text, all evaluated inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: A field with a number, and all before it since the last match; ``\\G`` and the possessive groups pass strings whole.
_NUMBER_FIELD = (
    r'\G((?:[^"]++|"(?:[^"\\]++|\\.)*+"(?!\s*+:\s*+[-0-9]))*+"(?:[^"\\]++|\\.)*+"\s*+:\s*+)(-?[0-9][0-9.eE+\-]*+)'
)
#: Numbers that are printed in another way than they may be written: those with a fraction, an exponent or a leading zero.
_REPRINTED = r":\s*-?(?:[0-9]+[.eE]|0)"
_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a costly value that is computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def strict_value(payload: Column | str, ddl: str) -> Column:
    """The text read as exactly one JSON value of type ``ddl``; null for anything else.

    ``ddl`` is an array of text, or a struct with a text field ``id``.  ``from_json`` stops after the first value.
    So the text is read as the first of two elements of an array, of which the second is a checksum of the text: if
    anything stands behind the text's value, the array ends early, is malformed or has other elements.
    """
    text = _col(payload)
    seal = F.hex(F.xxhash64(text))
    is_array = ddl.startswith("array")
    last = F.concat(F.lit(',["' if is_array else ',{"id":"'), seal, F.lit('"]]' if is_array else '"}]'))
    both = F.from_json(F.concat(F.lit("["), text, last), f"array<{ddl}>", _OPTIONS)
    whole = lambda b: (F.size(b) == 2) & ((b[1][0] if is_array else b[1]["id"]) == seal)
    return once(both, lambda b: F.when(whole(b), b[0]))


def quoted_numbers(payload: Column | str, ddl: str) -> Column:
    """The JSON object read as the struct ``ddl`` with each number as the text it was written as.

    ``from_json`` reads a number into a text field by printing it anew: ``35.2570`` becomes ``35.257``.  Here every
    number in a field is first put in quotes.  Null if the text has no number that could change.
    """
    text = _col(payload)
    quoted = F.regexp_replace(text, _NUMBER_FIELD, '$1"$2"')
    return F.when(text.rlike(_REPRINTED), F.from_json(quoted, ddl, _OPTIONS))


def top_level_keys(payload: Column | str) -> Column:
    """Field names of a JSON object, in order; null when the text is not one JSON object."""
    return F.when(is_json_object(payload), F.json_object_keys(_col(payload)))


def is_json_object(payload: Column | str) -> Column:
    """True when the text is exactly one JSON object; never null."""
    return strict_value(payload, "struct<id:string>").isNotNull()


def has_field(payload: Column | str, field: str) -> Column:
    """True when the JSON object has the top-level field (whatever its value, null included)."""
    return F.coalesce(F.array_contains(top_level_keys(payload), F.lit(field)), F.lit(False))


def json_value_kind(variant: Column, field: str) -> Column:
    """Kind of a top-level field's value ('STRING', 'BIGINT', 'BOOLEAN', 'VOID' for null, ...).

    ``variant`` is the payload parsed with ``try_parse_json``; an absent field gives null.
    """
    path = "$['" + field.replace("'", "\\'") + "']"
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
