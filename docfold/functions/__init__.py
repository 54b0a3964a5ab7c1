"""Column expressions used by the operators: time, JSON text, flags, text and postal codes."""

from docfold.functions.columns import as_col, as_list
from docfold.functions.flags import flag_is_set
from docfold.functions.jsontext import (
    BOOLEAN,
    NUMBER,
    STRING,
    array_to_json_texts,
    json_boolean,
    json_number,
    json_object,
    json_string,
    struct_to_json_text,
)
from docfold.functions.text import (
    FINAL_DELIVERY_STATUSES,
    KNOWN_STATUSES,
    concat_strict,
    join_present,
    normalize_status,
    zero_pad,
)
from docfold.functions.time import (
    day_start,
    epoch_millis_to_date,
    epoch_millis_to_timestamp,
    hours_between,
    ntz_literal,
    shift_time,
    timestamp_to_day,
    to_epoch_millis,
)

__all__ = [
    "BOOLEAN",
    "FINAL_DELIVERY_STATUSES",
    "KNOWN_STATUSES",
    "NUMBER",
    "STRING",
    "array_to_json_texts",
    "as_col",
    "as_list",
    "concat_strict",
    "day_start",
    "epoch_millis_to_date",
    "epoch_millis_to_timestamp",
    "flag_is_set",
    "hours_between",
    "join_present",
    "json_boolean",
    "json_number",
    "json_object",
    "json_string",
    "normalize_status",
    "ntz_literal",
    "shift_time",
    "struct_to_json_text",
    "timestamp_to_day",
    "to_epoch_millis",
    "zero_pad",
]
