"""Compact JSON text built from Column expressions.

Document arrays hold each child row as canonical JSON text: keys in a fixed
order, no white space outside strings, integers written plainly, booleans as
``true``/``false`` and NULL as ``null``. Strings keep non-ASCII characters and
escape only the quote, the backslash and the control characters U+0000 to
U+001F, the latter always as ``\\u00xx`` with lower-case hex.

Building the text with built-in string functions keeps the work inside
whole-stage code generation, and the control-character pass only runs on the
rare values that hold one.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfold.functions.columns import as_col

# JSON value kinds understood by json_object.
NUMBER = "number"
STRING = "string"
BOOLEAN = "boolean"

_CONTROL_CLASS = "[\\x{0}-\\x{1f}]"


def _escape_controls(c: Column) -> Column:
    """Each character below U+0020 as ``\\u00xx`` (lower-case hex); others unchanged."""
    chars = F.split(c, "", -1)
    escaped = F.transform(
        chars,
        lambda ch: F.when(
            F.ascii(ch) < 0x20, F.concat(F.lit("\\u00"), F.lower(F.lpad(F.hex(F.ascii(ch)), 2, "0")))
        ).otherwise(ch),
    )
    return F.array_join(escaped, "")


def json_string(c) -> Column:
    """A string as a quoted JSON literal, or ``null``."""
    c = as_col(c)
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    escaped = F.when(escaped.rlike(_CONTROL_CLASS), _escape_controls(escaped)).otherwise(escaped)
    return F.when(c.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def json_number(c) -> Column:
    """An integral number as JSON text, or ``null``."""
    return F.coalesce(as_col(c).cast("string"), F.lit("null"))


def json_boolean(c) -> Column:
    """A boolean as ``true``/``false``, or ``null``."""
    c = as_col(c)
    return F.when(c.isNull(), F.lit("null")).when(c, F.lit("true")).otherwise(F.lit("false"))


_ENCODERS: dict[str, Callable[[Column], Column]] = {
    NUMBER: json_number,
    STRING: json_string,
    BOOLEAN: json_boolean,
}


def json_object(fields: Sequence[tuple[str, str, Column]]) -> Column:
    """Compact JSON object text from ``(key, kind, value)`` triples, in the given order."""
    parts: list[Column] = []
    for i, (key, kind, value) in enumerate(fields):
        prefix = ("{" if i == 0 else ",") + json.dumps(key, ensure_ascii=False) + ":"
        parts.append(F.lit(prefix))
        parts.append(_ENCODERS[kind](value))
    parts.append(F.lit("}") if fields else F.lit("{}"))
    return F.concat(*parts)


def struct_to_json_text(value: Column, spec: Sequence[tuple[str, str]]) -> Column:
    """JSON text of a struct value whose fields are listed in ``spec`` as ``(name, kind)``."""
    return json_object([(name, kind, value.getField(name)) for name, kind in spec])


def array_to_json_texts(arr, spec: Sequence[tuple[str, str]]) -> Column:
    """Each struct element of an array as JSON text; NULL stays NULL."""
    return F.transform(as_col(arr), lambda x: struct_to_json_text(x, spec))
