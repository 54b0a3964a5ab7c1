"""Mend and trace the mail data: misread barcodes, corrected pieces, drifting logs, and the way back to flat tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.functions.time import epoch_millis_to_timestamp
from docfold.operators.quality import find_orphans
from docfold.plans import mail
from docfold.session import new_work_dir
from docfold.sources import jsonlog

# Barcodes that differ in one place agree in all places but those of one remainder by this number.
PLACE_GROUPS = 6
HISTORY_FIELDS = [c for c in mail.PIECE_COLS if c not in (mail.KEY, mail.PIECE_ID)]

# DuckDB statement of the result of match_misread_scans.
MATCH_MISREAD_SCANS_SQL = """
WITH o AS (SELECT DISTINCT delivery_scan_id, imb FROM delivery_scans
  WHERE imb IS NOT NULL AND imb NOT IN (SELECT imb FROM mailpieces WHERE imb IS NOT NULL)),
p AS (SELECT DISTINCT imb AS piece FROM mailpieces WHERE imb IS NOT NULL),
m AS (SELECT o.imb, count(*) AS candidates, min(piece) AS piece
  FROM (SELECT DISTINCT imb FROM o) o JOIN p ON length(o.imb) = length(piece)
  WHERE len(list_filter(range(1, length(o.imb) + 1), lambda i: substr(o.imb, i, 1) <> substr(piece, i, 1))) = 1
  GROUP BY o.imb)
SELECT delivery_scan_id, o.imb, coalesce(candidates, 0) AS candidates, CASE WHEN candidates = 1 THEN piece END AS matched_imb
FROM o LEFT JOIN m ON o.imb = m.imb"""

# DuckDB statement of the result of mailpiece_version_history.
MAILPIECE_VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM mailpieces WHERE imb IS NOT NULL),
v AS (SELECT imb, row_number() OVER w AS version, mailpiece_id, lead(mailpiece_id) OVER w AS next_mailpiece_id,
  {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in HISTORY_FIELDS)}
  FROM d WINDOW w AS (PARTITION BY imb ORDER BY mailpiece_id))
SELECT *, CASE WHEN version > 1 THEN list_filter([
  {", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER u THEN '{c}' END" for c in sorted(HISTORY_FIELDS))}],
  lambda x: x IS NOT NULL) END AS changed_fields
FROM v WINDOW u AS (PARTITION BY imb ORDER BY version)"""

# DuckDB statement of the result of restore_source_tables.
RESTORE_SOURCE_TABLES_SQL = """
SELECT DISTINCT s.delivery_scan_id, imb, make_timestamp(s.scan_datetime * 1000) AS scan_datetime, s.scan_zipcode,
  s.delivery_status, s.is_returned::INTEGER AS is_returned, s.is_forwarded::INTEGER AS is_forwarded, s.forwarded_address,
  make_timestamp(s.return_start_date * 1000) AS return_start_date,
  make_timestamp(s.forward_start_date * 1000) AS forward_start_date
FROM (SELECT imb, unnest(scans) AS s FROM mail_documents) WHERE s IS NOT NULL"""


def _drift_sql(table: str, fields: list[tuple[str, str]]) -> str:
    declared = ", ".join(f"('{n}', '{'string' if kind == jsonlog.STRING else 'number'}')" for n, kind in fields)
    return f"""
SELECT '{table}' AS topic, field, json_type, count(*) AS records, min(log_offset) AS first_offset,
  max(log_offset) AS last_offset,
  CASE WHEN any_value(declared) IS NULL THEN 'unknown_field' WHEN json_type = 'missing' THEN 'missing_field'
    WHEN json_type NOT IN ('null', any_value(declared)) THEN 'wrong_type' ELSE 'ok' END AS finding
FROM (
  SELECT log_offset, field, CASE json_type(record_value, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string'
    WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    ELSE 'number' END AS json_type
  FROM (SELECT log_offset, record_value, unnest(json_keys(record_value)) AS field FROM {table}
    WHERE CASE WHEN json_valid(record_value) THEN json_type(record_value) = 'OBJECT' END)
  UNION ALL
  SELECT log_offset, name, 'missing' FROM {table}, (VALUES {declared}) f(name, declared)
  WHERE CASE WHEN json_valid(record_value) THEN json_type(record_value) = 'OBJECT'
    AND NOT list_contains(json_keys(record_value), name) END
) LEFT JOIN (VALUES {declared}) f(name, declared) ON field = name GROUP BY field, json_type"""


# DuckDB statement of the result of log_schema_drift.
LOG_SCHEMA_DRIFT_SQL = (
    _drift_sql(mail.PIECE_LOG, mail.PIECE_LOG_FIELDS) + "\nUNION ALL" + _drift_sql(mail.SCAN_LOG, mail.SCAN_LOG_FIELDS)
)


def _masked(barcode: str) -> Column:
    """The barcode once for each group of places, with those places blanked out."""
    places = F.split(F.col(barcode), "")
    return F.array(
        *(
            F.concat(F.lit(f"{k}:"), F.array_join(F.transform(places, _blank(k)), ""))
            for k in range(PLACE_GROUPS)
        )
    )


def _blank(group: int):
    return lambda char, at: F.when(at % PLACE_GROUPS == group, F.lit(" ")).otherwise(char)


def match_misread_scans(spark: SparkSession, root: str) -> DataFrame:
    """For each scan of an unknown barcode, the one piece whose barcode differs from it in a single place.

    Barcodes meet by what is left of them without every sixth place, so a misread
    one is compared with a few pieces, not with all. Where several pieces fit, the
    scan stays unmatched.
    """
    pieces = mail.pieces(spark, root)
    orphans = find_orphans(mail.scans(spark, root), pieces, mail.KEY).select(mail.SCAN_ID, mail.KEY)
    orphans = orphans.dropDuplicates([mail.SCAN_ID])
    misread = orphans.select(mail.KEY).distinct().select(mail.KEY, F.explode(_masked(mail.KEY)).alias("rest"))
    known = pieces.select(F.col(mail.KEY).alias("piece")).where("piece is not null").distinct()
    known = known.select("piece", F.explode(_masked("piece")).alias("rest"))
    places = F.sequence(F.lit(1), F.length(mail.KEY))
    apart = F.filter(places, lambda i: F.substring(F.col(mail.KEY), i, F.lit(1)) != F.substring(F.col("piece"), i, F.lit(1)))
    # Two barcodes with one difference share exactly one of the six rests, so no pair comes twice.
    near = misread.join(known, "rest").where((F.length(mail.KEY) > 0) & (F.size(apart) == 1))
    found = near.groupBy(mail.KEY).agg(F.count("*").alias("candidates"), F.min("piece").alias("piece"))
    return orphans.join(found, mail.KEY, "left").select(
        mail.SCAN_ID,
        mail.KEY,
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("piece")).alias("matched_imb"),
    )


def mailpiece_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every correction of a piece as a numbered version, with the fields that it changed.

    A correction's NULL keeps the earlier value, so the last version is the current
    row of the piece.
    """
    rows = mail.pieces(spark, root).where(F.col(mail.KEY).isNotNull()).dropDuplicates([mail.KEY, mail.PIECE_ID])
    order = Window.partitionBy(mail.KEY).orderBy(mail.PIECE_ID)
    versions = rows.select(
        mail.KEY,
        F.row_number().over(order).alias("version"),
        mail.PIECE_ID,
        F.lead(mail.PIECE_ID).over(order).alias("next_mailpiece_id"),
        *(F.last(c, ignorenulls=True).over(order).alias(c) for c in HISTORY_FIELDS),
    )
    before = {c: F.lag(c).over(order) for c in HISTORY_FIELDS}
    changed = F.array_compact(F.array(*(F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in sorted(HISTORY_FIELDS))))
    return versions.withColumn("changed_fields", F.when(F.col("version") > 1, changed))


def _field_types(records: DataFrame, topic: str, fields: list[tuple[str, str]]) -> DataFrame:
    """How often each field of the topic's JSON objects has each JSON type."""
    checked = jsonlog.parse_records(records, [], keep=("log_offset", "record_value")).where(jsonlog.USABLE)
    value = F.parse_json("record_value")
    kind = F.schema_of_variant
    present = F.transform(
        F.map_entries(F.variant_get(value, "$", "map<string,variant>")),
        lambda e: F.struct(e["key"].alias("field"), kind(e["value"]).alias("type")),
    )
    names = F.json_object_keys("record_value")
    missing = F.transform(
        F.array_except(F.array(*(F.lit(n) for n, _ in fields)), names),
        lambda n: F.struct(n.alias("field"), F.lit("missing").alias("type")),
    )
    typed = checked.select("log_offset", F.inline(F.concat(present, missing)))
    names_of_types = {"missing": "missing", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    json_type = reduce(
        lambda rest, pair: F.when(F.col("type") == pair[0], F.lit(pair[1])).otherwise(rest),
        names_of_types.items(),
        F.when(F.col("type").startswith("OBJECT"), "object").when(F.col("type").startswith("ARRAY"), "array").otherwise("number"),
    )
    counts = typed.groupBy("field", json_type.alias("json_type")).agg(
        F.count("*").alias("records"), F.min("log_offset").alias("first_offset"), F.max("log_offset").alias("last_offset")
    )
    text = [n for n, k in fields if k == jsonlog.STRING]
    numbers = [n for n, k in fields if k != jsonlog.STRING]
    finding = (
        F.when(~F.col("field").isin(text + numbers), "unknown_field")
        .when(F.col("json_type") == "missing", "missing_field")
        .when(F.col("json_type") == "null", "ok")
        .when(F.col("json_type") == F.when(F.col("field").isin(text), "string").otherwise("number"), "ok")
        .otherwise("wrong_type")
    )
    return counts.select(F.lit(topic).alias("topic"), "*", finding.alias("finding"))


def log_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """The fields and JSON types that both logs carry, against their declared schemas."""
    pieces = _field_types(mail.piece_log(spark, root), mail.PIECE_LOG, mail.PIECE_LOG_FIELDS)
    return pieces.unionByName(_field_types(mail.scan_log(spark, root), mail.SCAN_LOG, mail.SCAN_LOG_FIELDS))


def restore_source_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the collection's documents back as flat parent and scan tables, and return the scans.

    The tables lie in ``target``, a new folder by default, under the names and in the
    form of the source, so every job can read them from there. Dates of pieces come
    back as midnight, since documents hold no time of day.
    """
    target = target or new_work_dir(spark, "restored")
    documents = mail.documents_table(spark, root)
    pieces = documents.select("*", "address.*").withColumns({c: F.col(c).cast("timestamp_ntz") for c in mail.PIECE_DATES})
    pieces.select(mail.PIECE_COLS).write.parquet(f"{target}/{mail.PIECES}.parquet")
    scans = documents.select(mail.KEY, F.explode("scans").alias("scan")).where("scan is not null").select(mail.KEY, "scan.*")
    scans = scans.withColumns(
        {c: epoch_millis_to_timestamp(c) for c in mail.SCAN_TIMES} | {c: F.col(c).cast("int") for c in mail.SCAN_FLAGS}
    )
    path = f"{target}/{mail.SCANS}.parquet"
    scans.select(mail.SCAN_COLS).distinct().write.parquet(path)
    return spark.read.parquet(path)
