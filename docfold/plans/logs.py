"""Source and log jobs: incremental reads, JSON logs, quarantine, mirrors and typed appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docfold import fs
from docfold.functions.time import ntz_literal
from docfold.operators.ids import assign_ids
from docfold.operators.quality import check_columns
from docfold.operators.topk import head_rows
from docfold.plans import mail
from docfold.session import new_work_dir
from docfold.sinks.store import DocumentStore
from docfold.sources import jsonlog
from docfold.sources.ingest import ingest_tables, read_log, saved_mark
from docfold.sources.layout import append_rows, write_clustered
from docfold.sources.tables import incremental_scan, table_path
from docfold.streaming import runner
from docfold.streaming.follow import POLL_EVERY, catch_up, follow_tables

# Rows of a clustered file of a large table, a few hundred MB.
CLUSTERED_FILE_ROWS = 10_000_000

# Default window of scans_in_window: the first week of November 2026.
DEFAULT_WINDOW = ("2026-11-01 00:00:00", "2026-11-08 00:00:00")

# DuckDB statement of the result of head_scan_log with its documented default of 5 records.
HEAD_SCAN_LOG_SQL = "SELECT log_offset, record_value, published_at FROM scan_records ORDER BY log_offset LIMIT 5"

# DuckDB statement of the result of scans_in_window over the default window.
SCANS_IN_WINDOW_SQL = """
SELECT DISTINCT * FROM delivery_scans
WHERE scan_datetime >= TIMESTAMP '2026-11-01 00:00:00' AND scan_datetime < TIMESTAMP '2026-11-08 00:00:00'"""


def _usable_sql(table: str, fields) -> str:
    """DuckDB text selecting the usable records of a log, typed, with offset and publication time."""
    kinds = {"bigint": ("UBIGINT", "BIGINT"), "int": ("UBIGINT", "BIGINT"), "string": ("VARCHAR",)}
    checks = " AND ".join(
        f"coalesce(json_type(record_value, '$.\"{n}\"'), 'NULL') IN ('NULL', "
        + ", ".join(f"'{t}'" for t in kinds[k])
        + ")"
        for n, k in fields
    )
    values = ", ".join(
        f"(record_value ->> '$.\"{n}\"')::{'VARCHAR' if k == 'string' else k.upper()} AS {n}" for n, k in fields
    )
    return (
        f"SELECT log_offset, published_at, {values} FROM {table} "
        f"WHERE json_valid(record_value) AND json_type(record_value) = 'OBJECT' AND {checks}"
    )


# DuckDB text of the usable, typed records of each log.
USABLE_PIECE_RECORDS_SQL = _usable_sql("mailpiece_records", mail.PIECE_LOG_FIELDS)
USABLE_SCAN_RECORDS_SQL = _usable_sql("scan_records", mail.SCAN_LOG_FIELDS)

# DuckDB statement of the result of parse_mailpiece_records.
PARSE_MAILPIECE_RECORDS_SQL = f"SELECT * EXCLUDE (published_at) FROM ({USABLE_PIECE_RECORDS_SQL})"

# DuckDB statement of the result of parse_scan_records.
PARSE_SCAN_RECORDS_SQL = f"SELECT * EXCLUDE (published_at) FROM ({USABLE_SCAN_RECORDS_SQL})"

# DuckDB statement of the result of quarantine_malformed_records.
QUARANTINE_MALFORMED_RECORDS_SQL = f"""
SELECT 'mailpiece_records' AS topic, log_offset, record_value FROM mailpiece_records
WHERE log_offset NOT IN (SELECT log_offset FROM ({USABLE_PIECE_RECORDS_SQL}))
UNION ALL
SELECT 'scan_records' AS topic, log_offset, record_value FROM scan_records
WHERE log_offset NOT IN (SELECT log_offset FROM ({USABLE_SCAN_RECORDS_SQL}))"""

# DuckDB statement of the result of dedupe_scan_records.
DEDUPE_SCAN_RECORDS_SQL = f"""
SELECT * EXCLUDE (published_at, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_scan_id ORDER BY log_offset) AS rn
  FROM ({USABLE_SCAN_RECORDS_SQL}) WHERE delivery_scan_id IS NOT NULL) WHERE rn = 1"""

# DuckDB statement of the result of assign_log_scan_ids with start 1.
ASSIGN_LOG_SCAN_IDS_SQL = f"""
SELECT log_offset, row_number() OVER (ORDER BY log_offset) AS row_id FROM ({USABLE_SCAN_RECORDS_SQL})"""

# DuckDB statement of the result of mirror_mailpieces.
MIRROR_MAILPIECES_SQL = f"""
SELECT * EXCLUDE (log_offset, published_at, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY mailpiece_id ORDER BY log_offset DESC) AS rn
  FROM ({USABLE_PIECE_RECORDS_SQL}) WHERE mailpiece_id IS NOT NULL) WHERE rn = 1"""

# DuckDB statement of the result of mirror_delivery_scans.
MIRROR_DELIVERY_SCANS_SQL = f"""
SELECT * EXCLUDE (log_offset, published_at, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_scan_id ORDER BY log_offset DESC) AS rn
  FROM ({USABLE_SCAN_RECORDS_SQL}) WHERE delivery_scan_id IS NOT NULL) WHERE rn = 1"""

# DuckDB statement of the result of log_health_summary.
LOG_HEALTH_SUMMARY_SQL = f"""
SELECT 'mailpiece_records' AS topic, count(*) AS records,
  count(*) - (SELECT count(*) FROM ({USABLE_PIECE_RECORDS_SQL})) AS unusable,
  (SELECT count(DISTINCT mailpiece_id) FROM ({USABLE_PIECE_RECORDS_SQL})) AS distinct_ids,
  (SELECT count(mailpiece_id) - count(DISTINCT mailpiece_id) FROM ({USABLE_PIECE_RECORDS_SQL})) AS redelivered,
  min(published_at) AS first_published, max(published_at) AS last_published
FROM mailpiece_records
UNION ALL
SELECT 'scan_records', count(*),
  count(*) - (SELECT count(*) FROM ({USABLE_SCAN_RECORDS_SQL})),
  (SELECT count(DISTINCT delivery_scan_id) FROM ({USABLE_SCAN_RECORDS_SQL})),
  (SELECT count(delivery_scan_id) - count(DISTINCT delivery_scan_id) FROM ({USABLE_SCAN_RECORDS_SQL})),
  min(published_at), max(published_at)
FROM scan_records"""

# DuckDB statement of the result of append_typed_scans.
APPEND_TYPED_SCANS_SQL = f"""
WITH first AS (
  SELECT * FROM ({DEDUPE_SCAN_RECORDS_SQL})
  WHERE delivery_scan_id NOT IN (SELECT delivery_scan_id FROM delivery_scans)
    AND imb IS NOT NULL AND scan_datetime IS NOT NULL AND scan_zipcode IS NOT NULL
    AND delivery_status IS NOT NULL AND is_returned IN (0, 1) AND is_forwarded IN (0, 1))
SELECT * FROM delivery_scans
UNION ALL
SELECT delivery_scan_id, imb, make_timestamp(scan_datetime * 1000), scan_zipcode, delivery_status,
  is_returned, is_forwarded, forwarded_address, make_timestamp(return_start_date * 1000),
  make_timestamp(forward_start_date * 1000) FROM first"""

# DuckDB statement of the result of write_scans_clustered: the same rows.
WRITE_SCANS_CLUSTERED_SQL = "SELECT * FROM delivery_scans"

# DuckDB statement of the result of ingest_poll from empty marks.
INGEST_POLL_SQL = """
SELECT 'mailpieces' AS source_table, mailpiece_id AS source_id,
  to_json({'mailpiece_id': mailpiece_id, 'cust_id': cust_id, 'name': name, 'address_line_1': address_line_1,
    'address_line_2': address_line_2, 'city': city, 'state': state, 'zip_code': zip_code, 'imb': imb,
    'statement_gen_date': epoch_ms(statement_gen_date), 'print_sla_date': epoch_ms(print_sla_date),
    'delivery_sla_date': epoch_ms(delivery_sla_date)})::VARCHAR AS record_value
FROM (SELECT DISTINCT * FROM mailpieces)
UNION ALL
SELECT 'delivery_scans', delivery_scan_id,
  to_json({'delivery_scan_id': delivery_scan_id, 'imb': imb, 'scan_datetime': epoch_ms(scan_datetime),
    'scan_zipcode': scan_zipcode, 'delivery_status': delivery_status, 'is_returned': is_returned,
    'is_forwarded': is_forwarded, 'forwarded_address': forwarded_address,
    'return_start_date': epoch_ms(return_start_date), 'forward_start_date': epoch_ms(forward_start_date)})::VARCHAR
FROM (SELECT DISTINCT * FROM delivery_scans)"""

# DuckDB statement of the result of encode_scan_log.
ENCODE_SCAN_LOG_SQL = """
SELECT delivery_scan_id,
  to_json({'delivery_scan_id': delivery_scan_id, 'imb': imb, 'scan_datetime': epoch_ms(scan_datetime),
    'scan_zipcode': scan_zipcode, 'delivery_status': delivery_status, 'is_returned': is_returned,
    'is_forwarded': is_forwarded, 'forwarded_address': forwarded_address,
    'return_start_date': epoch_ms(return_start_date), 'forward_start_date': epoch_ms(forward_start_date)})::VARCHAR
  AS record_value
FROM delivery_scans"""


# DuckDB statement of the result of incremental_scan_mailpieces with both bounds open.
INCREMENTAL_SCAN_MAILPIECES_SQL = "SELECT * FROM mailpieces"

# DuckDB statement of the result of incremental_scan_delivery_scans with both bounds open.
INCREMENTAL_SCAN_DELIVERY_SCANS_SQL = "SELECT * FROM delivery_scans"


def incremental_scan_mailpieces(spark: SparkSession, root: str, after=None, until=None) -> DataFrame:
    """Parent rows with ``after < mailpiece_id <= until``; a NULL bound is open."""
    return incremental_scan(mail.pieces(spark, root), mail.PIECE_ID, after, until)


def incremental_scan_delivery_scans(spark: SparkSession, root: str, after=None, until=None) -> DataFrame:
    """Scan rows with ``after < delivery_scan_id <= until``, by id and never by scan time."""
    return incremental_scan(mail.scans(spark, root), mail.SCAN_ID, after, until)


def encode_scan_log(spark: SparkSession, root: str) -> DataFrame:
    """Each stored scan row as a JSON log record: times as epoch ms, flags as numbers."""
    s = mail.scans(spark, root)
    return s.select(mail.SCAN_ID, jsonlog.encode_json_log(s, mail.SCAN_COLS).alias("record_value"))


def parse_mailpiece_records(spark: SparkSession, root: str) -> DataFrame:
    """The usable parent log records, typed, with their offsets."""
    return mail.usable_piece_records(spark, root)


def parse_scan_records(spark: SparkSession, root: str) -> DataFrame:
    """The usable scan log records, typed, with their offsets."""
    return mail.usable_scan_records(spark, root)


def malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of either log that cannot be read under the declared schemas."""
    bad_pieces = jsonlog.unusable_records(mail.piece_log(spark, root), mail.PIECE_LOG_FIELDS)
    bad_scans = jsonlog.unusable_records(mail.scan_log(spark, root), mail.SCAN_LOG_FIELDS)
    return bad_pieces.select(F.lit(mail.PIECE_LOG).alias("topic"), "log_offset", "record_value").unionByName(
        bad_scans.select(F.lit(mail.SCAN_LOG).alias("topic"), "log_offset", "record_value")
    )


def quarantine_malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Write the unreadable records to a quarantine folder and return them."""
    folder = new_work_dir(spark, "quarantine")
    malformed_records(spark, root).write.parquet(folder)
    return spark.read.parquet(folder)


def ingest_poll(
    spark: SparkSession,
    root: str,
    after_mailpiece_id=None,
    after_delivery_scan_id=None,
) -> DataFrame:
    """One poll of both source tables into their JSON logs; returns the appended records."""
    log_root = new_work_dir(spark, "logs")
    sources = {
        mail.PIECES: (mail.pieces(spark, root), mail.PIECE_ID),
        mail.SCANS: (mail.scans(spark, root), mail.SCAN_ID),
    }
    marks = {mail.PIECES: after_mailpiece_id, mail.SCANS: after_delivery_scan_id}
    ingest_tables(spark, sources, log_root, start_marks=marks)
    parts = [read_log(spark, f"{log_root}/{name}") for name in sources if _has_log(spark, f"{log_root}/{name}")]
    if not parts:
        schema = "source_table string, source_id bigint, record_value string"
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def follow_source_tables(
    spark: SparkSession, pieces: str, scans: str, log_root: str, every: str = POLL_EVERY, meanwhile=()
) -> DataFrame:
    """Keep polling both source tables into their JSON logs until they are read; returns all logged records.

    ``pieces`` and ``scans`` are Parquet tables that may grow while the job runs. Each function
    in ``meanwhile`` is called once the job has caught up, which then reads on. A stopped job
    resumes from ``log_root``.
    """
    sources = {mail.PIECES: (pieces, mail.PIECE_ID), mail.SCANS: (scans, mail.SCAN_ID)}
    queries = follow_tables(spark, sources, log_root, every)
    try:
        catch_up(queries)
        for step in meanwhile:
            step()
            catch_up(queries)
    finally:
        for q in queries:
            q.stop()
    logs = [read_log(spark, f"{log_root}/{name}") for name in sources if _has_log(spark, f"{log_root}/{name}")]
    if not logs:
        return spark.createDataFrame([], "source_table string, source_id bigint, record_value string")
    return reduce(DataFrame.unionByName, logs)


def _has_log(spark: SparkSession, log_dir: str) -> bool:
    return saved_mark(spark, log_dir) is not None


def _newest_per_id(records: DataFrame, fields, id_col: str) -> DataFrame:
    """Per id, the whole record with the highest offset, keeping that offset."""
    others = [n for n, _ in fields if n != id_col]
    newest = records.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(F.struct(F.col("log_offset"), *[F.col(n) for n in others])).alias("_r")
    )
    return newest.select(
        F.col(id_col), *[F.col("_r").getField(n).alias(n) for n in others], F.col("_r.log_offset").alias("log_offset")
    )


def mirror_log(
    spark: SparkSession,
    log_path: str,
    fields,
    id_col: str,
    work: str,
    max_files_per_trigger: int | None = None,
) -> DocumentStore:
    """Keep a flat copy of a log, replaced record by record on its id, as a resumable stream.

    Each micro-batch upserts the newest record per id into ``<work>/mirror``;
    the store keeps, per id, the copy with the highest offset, so batches may
    arrive in any order. Unusable records go to ``<work>/quarantine``. The
    checkpoint in ``<work>/_checkpoints`` makes a restart resume after the last
    processed file.
    """
    raw = jsonlog.read_log_stream(spark, log_path, max_files_per_trigger)
    bad = jsonlog.unusable_records(raw, fields)
    store = DocumentStore(spark, f"{work}/mirror", id_col, version_col="log_offset")

    def write(batch: DataFrame, batch_id: int) -> None:
        store.upsert(_newest_per_id(batch, fields, id_col), batch_id)

    usable = jsonlog.usable_records(raw, fields)
    runner.await_all(
        [
            runner.start(bad, f"{work}/_checkpoints/quarantine", output_mode="append", path=f"{work}/quarantine"),
            runner.start(usable, f"{work}/_checkpoints/mirror", write, output_mode="append"),
        ]
    )
    return store


def _mirror(spark: SparkSession, root: str, log: str, fields, id_col: str, label: str) -> DataFrame:
    store = mirror_log(spark, table_path(root, log), fields, id_col, new_work_dir(spark, label))
    out = store.read()
    if out is None:
        return spark.createDataFrame([], ", ".join(f"{n} {k}" for n, k in fields))
    return out.select(*[n for n, _ in fields])


def mirror_mailpieces(spark: SparkSession, root: str) -> DataFrame:
    """A flat copy of the parent log by mailpiece_id; the highest offset wins whole."""
    return _mirror(spark, root, mail.PIECE_LOG, mail.PIECE_LOG_FIELDS, mail.PIECE_ID, "mirror-mailpieces")


def mirror_delivery_scans(spark: SparkSession, root: str) -> DataFrame:
    """A flat copy of the scan log by delivery_scan_id; the highest offset wins whole."""
    return _mirror(spark, root, mail.SCAN_LOG, mail.SCAN_LOG_FIELDS, mail.SCAN_ID, "mirror-scans")


def mirror_logs(spark: SparkSession, piece_log: str, scan_log: str, work: str) -> DataFrame:
    """Bring the flat mirrors of both logs in ``work`` up to date, and return what each mirror row is made of.

    Columns: topic, source_id, imb and log_offset of the record that the row holds,
    and how many usable records of that id were read. Every call goes on where the
    last one stopped or failed. A file sink notes the records read, so a retried
    batch counts once, like in the mirror itself.
    """
    held = None
    for topic, path, fields, id_col in (
        (mail.PIECE_LOG, piece_log, mail.PIECE_LOG_FIELDS, mail.PIECE_ID),
        (mail.SCAN_LOG, scan_log, mail.SCAN_LOG_FIELDS, mail.SCAN_ID),
    ):
        mirror = mirror_log(spark, path, fields, id_col, f"{work}/{topic}").read()
        usable = jsonlog.usable_records(jsonlog.read_log_stream(spark, path), fields)
        ids = usable.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("source_id"), "log_offset")
        seen = f"{work}/{topic}/seen"
        runner.run_to_end(ids, f"{work}/{topic}/_checkpoints/seen", output_mode="append", path=seen)
        if mirror is None:
            continue
        counts = spark.read.schema(ids.schema).parquet(seen).groupBy("source_id").agg(F.count("*").alias("records"))
        rows = mirror.select(F.lit(topic).alias("topic"), F.col(id_col).alias("source_id"), mail.KEY, "log_offset")
        rows = rows.join(counts, "source_id").select("topic", "source_id", mail.KEY, "log_offset", "records")
        held = rows if held is None else held.unionByName(rows)
    if held is None:
        return spark.createDataFrame([], "topic string, source_id long, imb string, log_offset long, records long")
    return held


def head_scan_log(spark: SparkSession, root: str, n: int | None = 5) -> DataFrame:
    """The first ``n`` raw scan log records by offset (all when ``n`` is None)."""
    return head_rows(mail.scan_log(spark, root), "log_offset", n)


def dedupe_scan_records(spark: SparkSession, root: str) -> DataFrame:
    """One usable scan record per delivery_scan_id: the one with the smallest offset."""
    fields = [n for n, _ in mail.SCAN_LOG_FIELDS if n != mail.SCAN_ID]
    recs = mail.usable_scan_records(spark, root).where(F.col(mail.SCAN_ID).isNotNull())
    first = recs.groupBy(mail.SCAN_ID).agg(F.min(F.struct("log_offset", *fields)).alias("_r"))
    return first.select(
        F.col("_r.log_offset").alias("log_offset"),
        mail.SCAN_ID,
        *[F.col("_r").getField(n).alias(n) for n in fields],
    )


def assign_log_scan_ids(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Consecutive ids for the usable scan records in log-offset order, from ``start``."""
    recs = mail.usable_scan_records(spark, root).select("log_offset")
    return assign_ids(recs, "log_offset", "row_id", start).select("log_offset", "row_id")


SCAN_TABLE_SCHEMA = T.StructType(
    [
        T.StructField(mail.SCAN_ID, T.LongType()),
        T.StructField(mail.KEY, T.StringType()),
        T.StructField("scan_datetime", T.TimestampNTZType()),
        T.StructField("scan_zipcode", T.StringType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("is_returned", T.IntegerType()),
        T.StructField("is_forwarded", T.IntegerType()),
        T.StructField("forwarded_address", T.StringType()),
        T.StructField("return_start_date", T.TimestampNTZType()),
        T.StructField("forward_start_date", T.TimestampNTZType()),
    ]
)

# Rules a scan must pass to enter the typed table.
SCAN_REQUIRED = [mail.KEY, "scan_datetime", "scan_zipcode", "delivery_status", "is_returned", "is_forwarded"]
SCAN_MAX_LEN = {mail.KEY: 31, "scan_zipcode": 11, "delivery_status": 20, "forwarded_address": 200}
SCAN_BITS = {"is_returned": (0, 1), "is_forwarded": (0, 1)}


def append_typed_scans(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Append new usable scans from the log to a typed scan table; rejects go to a side folder.

    A candidate is the lowest-offset usable record of an id not yet in the table.
    It is rejected when a required field is NULL or a flag is not 0 or 1; then
    ``<work>/rejected`` holds the whole record once for each ``rule`` it breaks. The
    table is the landed rows and those in ``<work>/appended``, so another call with
    the same folder appends and rejects only what is new.
    """
    work = work or new_work_dir(spark, "typed-scans")
    table = mail.scans(spark, root).select(*mail.SCAN_COLS)
    if fs.exists(spark, f"{work}/appended"):
        table = table.unionByName(spark.read.schema(SCAN_TABLE_SCHEMA).parquet(f"{work}/appended"))
    first = dedupe_scan_records(spark, root)
    known = table.select(mail.SCAN_ID)
    if fs.exists(spark, f"{work}/rejected"):
        known = known.unionByName(spark.read.parquet(f"{work}/rejected").select(mail.SCAN_ID))
    candidates = first.join(known.distinct(), mail.SCAN_ID, "left_anti")
    folder = new_work_dir(spark, "new-scans")
    mail.scans_from_log_form(candidates).write.parquet(folder)
    typed = spark.read.schema(SCAN_TABLE_SCHEMA).parquet(folder)
    broken = check_columns(typed, mail.SCAN_ID, not_null=SCAN_REQUIRED, allowed=SCAN_BITS)
    typed.join(broken, mail.SCAN_ID).write.mode("append").parquet(f"{work}/rejected")
    append_rows(typed.join(broken, mail.SCAN_ID, "left_anti"), f"{work}/appended", SCAN_TABLE_SCHEMA)
    appended = spark.read.schema(SCAN_TABLE_SCHEMA).parquet(f"{work}/appended")
    return mail.scans(spark, root).select(*mail.SCAN_COLS).unionByName(appended)


def write_scans_clustered(spark: SparkSession, root: str, num_files: int | None = None) -> DataFrame:
    """Rewrite the scan table clustered by (scan_datetime, delivery_scan_id); return it read back."""
    folder = new_work_dir(spark, "scans-clustered")
    scans = mail.scans(spark, root)
    n = num_files or max(spark.sparkContext.defaultParallelism, scans.count() // CLUSTERED_FILE_ROWS)
    write_clustered(scans, folder, "scan_datetime", mail.SCAN_ID, n)
    return spark.read.parquet(folder)


def scans_in_window(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Distinct scans with ``start <= scan_datetime < end``: a range on scan time."""
    lo = ntz_literal(start or DEFAULT_WINDOW[0])
    hi = ntz_literal(end or DEFAULT_WINDOW[1])
    s = mail.scans(spark, root)
    return s.where((F.col("scan_datetime") >= lo) & (F.col("scan_datetime") < hi)).dropDuplicates([mail.SCAN_ID])


def _health(records: DataFrame, fields, id_col: str, topic: str) -> DataFrame:
    parsed = jsonlog.parse_records(records, fields, keep=("log_offset", "published_at"))
    ok_id = F.col(jsonlog.USABLE) & F.col(id_col).isNotNull()
    return parsed.agg(
        F.lit(topic).alias("topic"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col(jsonlog.USABLE)).alias("unusable"),
        F.count_distinct(F.when(ok_id, F.col(id_col))).alias("distinct_ids"),
        F.count_if(ok_id).alias("_with_id"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    ).select(
        "topic",
        "records",
        "unusable",
        "distinct_ids",
        (F.col("_with_id") - F.col("distinct_ids")).alias("redelivered"),
        "first_published",
        "last_published",
    )


def log_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per log: records, unusable records, distinct ids, redeliveries and publication span."""
    return _health(mail.piece_log(spark, root), mail.PIECE_LOG_FIELDS, mail.PIECE_ID, mail.PIECE_LOG).unionByName(
        _health(mail.scan_log(spark, root), mail.SCAN_LOG_FIELDS, mail.SCAN_ID, mail.SCAN_LOG)
    )
