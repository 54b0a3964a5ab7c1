"""Schemaless JSON logs: typing records on read, setting aside the unusable ones.

A log record is *usable* when its value is a JSON object and each declared
field, where present, is null or has the declared JSON type: a number for
integer fields, a string for text. A quoted number or ``true`` in a number
field, or a number in a text field, makes the record unusable, as does text
that is not a JSON object at all (cut off, empty, ``null``, an array, markup).
Missing fields read as NULL and unknown fields are ignored; names match
exactly, so a differently cased name is just an unknown field.

Records are parsed once into Spark's VARIANT type; ``schema_of_variant`` on each
field gives its JSON type, which ``from_json`` alone cannot check because it
converts a number into a string field silently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import fs
from docfold.functions.columns import as_col
from docfold.functions.time import to_epoch_millis

# Declared field kinds of a log schema.
BIGINT = "bigint"
INT = "int"
STRING = "string"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_ALLOWED = {BIGINT: _INTEGER_TYPES, INT: _INTEGER_TYPES, STRING: ("STRING",)}
_JSON_NULL = "VOID"
USABLE = "_usable"


def _field_path(name: str) -> str:
    return "$." + name


_PARSED = "_parsed"


def _with_parsed(records: DataFrame, value_col: str) -> DataFrame:
    """Parse each record once into a VARIANT column that every check then reads."""
    return records.withColumn(_PARSED, F.try_parse_json(F.col(value_col)))


def _known_schema_pattern(fields: Sequence[tuple[str, str]]) -> str:
    """A regex for the VARIANT schema text of an object holding only declared fields of allowed types."""
    pairs = "|".join(
        f"{name}: (?:{'|'.join((_JSON_NULL, *_ALLOWED[kind]))})" for name, kind in fields
    )
    return f"^OBJECT<(?:(?:{pairs})(?:, (?:{pairs}))*)?>$"


def record_checks(value, fields: Sequence[tuple[str, str]], parsed=None) -> tuple[Column, dict[str, Column]]:
    """(usable flag, typed field values) for a JSON text column and its parsed VARIANT.

    Most records hold exactly the declared fields, so one pattern match on the
    object's schema text accepts them; only the others (unknown fields, wrong
    types, nested values) are checked field by field.
    """
    text = as_col(value)
    v = as_col(parsed) if parsed is not None else F.try_parse_json(text)
    schema = F.schema_of_variant(v)
    # The parser stops after the first value. Where something follows a closing brace, the
    # text has to be the only element of an array as well.
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    alone = F.when(text.rlike(r"\}\s*\S"), F.schema_of_variant(listed).startswith("ARRAY") & F.variant_get(listed, "$[1]", "variant").isNull())
    shape_ok = v.isNotNull() & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$") & F.coalesce(alone, text.rlike(r"^[^}]*\}\s*$"))
    per_field = schema.startswith(F.lit("OBJECT"))
    values: dict[str, Column] = {}
    for name, kind in fields:
        path = _field_path(name)
        json_type = F.schema_of_variant(F.variant_get(v, path, "variant"))
        ok = json_type.isNull() | json_type.isin(_JSON_NULL, *_ALLOWED[kind])
        per_field = per_field & F.coalesce(ok, F.lit(False))
        values[name] = F.try_variant_get(v, path, kind)
    fast = schema.rlike(_known_schema_pattern(fields))
    usable = shape_ok & F.when(fast, F.lit(True)).otherwise(per_field)
    return F.coalesce(usable, F.lit(False)), values


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a batch input over the cluster's cores when it arrives in fewer partitions.

    A small log file is a single row group and would be parsed by one task. A
    large input already has many partitions and is left as it is.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def parse_records(
    records: DataFrame,
    fields: Sequence[tuple[str, str]],
    value_col: str = "record_value",
    keep: Sequence[str] = ("log_offset",),
) -> DataFrame:
    """Every record with a ``_usable`` flag, the kept columns and the typed fields.

    Field values are only meaningful on usable records.
    """
    parsed = _with_parsed(spread(records), value_col)
    usable, values = record_checks(value_col, fields, _PARSED)
    cols = [F.col(k) for k in keep] + [usable.alias(USABLE)] + [c.alias(n) for n, c in values.items()]
    if value_col not in keep:
        cols.append(F.col(value_col))
    # The non-deterministic column keeps this projection in place: without it the
    # optimizer pushes later filters below it and copies the parse into every
    # predicate, parsing each record once per field instead of once.
    return parsed.select(*cols, F.spark_partition_id().alias("_barrier")).drop("_barrier")


def usable_records(
    records: DataFrame,
    fields: Sequence[tuple[str, str]],
    value_col: str = "record_value",
    keep: Sequence[str] = ("log_offset",),
) -> DataFrame:
    """The usable records, typed: kept columns followed by the declared fields."""
    parsed = parse_records(records, fields, value_col, keep)
    return parsed.where(F.col(USABLE)).select(*keep, *[n for n, _ in fields])


def unusable_records(
    records: DataFrame,
    fields: Sequence[tuple[str, str]],
    value_col: str = "record_value",
    keep: Sequence[str] = ("log_offset",),
) -> DataFrame:
    """The records that cannot be read under the declared fields, unchanged."""
    usable, _ = record_checks(value_col, fields, _PARSED)
    cols = list(dict.fromkeys([*keep, value_col]))
    return _with_parsed(spread(records), value_col).where(~usable).select(*cols)


def split_records(records: DataFrame, fields, value_col: str = "record_value", keep=("log_offset",)):
    """(usable typed records, unusable raw records); together they cover every record once."""
    return (
        usable_records(records, fields, value_col, keep),
        unusable_records(records, fields, value_col, keep),
    )


def log_value_columns(df: DataFrame, cols: Sequence[str] | None = None) -> list[Column]:
    """Columns as they travel on a log: times as epoch ms, booleans as 0/1."""
    out = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for c in cols or df.columns:
        t = types[c]
        if isinstance(t, T.TimestampNTZType):
            out.append(to_epoch_millis(c).alias(c))
        elif isinstance(t, T.TimestampType):
            out.append(F.unix_millis(F.col(c)).alias(c))
        elif isinstance(t, T.BooleanType):
            out.append(F.col(c).cast("int").alias(c))
        else:
            out.append(F.col(c))
    return out


def encode_json_log(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """One JSON object per row, every column under its own name, NULLs written as null."""
    return F.to_json(F.struct(*log_value_columns(df, cols)), {"ignoreNullFields": "false"})


def read_log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A raw log table (``log_offset``, ``record_value``, ``published_at``) as a stream, from its start."""
    schema = "log_offset bigint, record_value string, published_at timestamp_ntz"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(fs.stream_source_path(spark, path))


def read_json_log(
    spark: SparkSession,
    path: str,
    fields: Sequence[tuple[str, str]],
    streaming: bool = False,
    keep: Sequence[str] = ("log_offset",),
) -> DataFrame:
    """A raw JSON log folder or file typed under the declared fields, from its first record.

    Batch or stream; only usable records come back, with the kept columns first.
    """
    if streaming:
        raw = read_log_stream(spark, path)
    else:
        raw = spark.read.schema("log_offset bigint, record_value string, published_at timestamp_ntz").parquet(path)
    return usable_records(raw, fields, keep=keep)
