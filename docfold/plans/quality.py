"""Data-quality reports: source constraints, duplicates, orphans, SLA dates and statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.text import KNOWN_STATUSES, normalize_status
from docfold.functions.time import shift_time
from docfold.operators.ids import bucket_of
from docfold.operators.quality import check_columns, find_duplicate_keys, find_orphans
from docfold.operators.topk import newest_rows
from docfold.plans import mail
from docfold.plans.logs import SCAN_BITS, SCAN_MAX_LEN, SCAN_REQUIRED
from docfold.session import new_work_dir

# The parent table's NOT NULL columns and maximum lengths in characters.
PIECE_REQUIRED = [
    "cust_id",
    "name",
    "address_line_1",
    "city",
    "state",
    "zip_code",
    mail.KEY,
    "statement_gen_date",
    "print_sla_date",
    "delivery_sla_date",
]
PIECE_MAX_LEN = {
    "name": 100,
    "address_line_1": 100,
    "address_line_2": 100,
    "city": 50,
    "state": 2,
    "zip_code": 11,
    mail.KEY: 31,
}

# DuckDB statement of the result of find_duplicate_imbs.
FIND_DUPLICATE_IMBS_SQL = """
SELECT imb, count(DISTINCT mailpiece_id) AS ids, count(*) AS rows,
  min(mailpiece_id) AS first_id, max(mailpiece_id) AS last_id
FROM mailpieces WHERE imb IS NOT NULL GROUP BY imb HAVING count(DISTINCT mailpiece_id) > 1"""

# DuckDB statement of the result of find_duplicate_scan_ids.
FIND_DUPLICATE_SCAN_IDS_SQL = """
SELECT delivery_scan_id, count(*) AS copies FROM delivery_scans GROUP BY delivery_scan_id HAVING count(*) > 1"""

# DuckDB statement of the result of check_mailpiece_constraints.
CHECK_MAILPIECE_CONSTRAINTS_SQL = """
SELECT DISTINCT mailpiece_id, rule FROM (
  SELECT mailpiece_id, unnest([
    CASE WHEN cust_id IS NULL THEN 'not_null:cust_id' END,
    CASE WHEN name IS NULL THEN 'not_null:name' END,
    CASE WHEN address_line_1 IS NULL THEN 'not_null:address_line_1' END,
    CASE WHEN city IS NULL THEN 'not_null:city' END,
    CASE WHEN state IS NULL THEN 'not_null:state' END,
    CASE WHEN zip_code IS NULL THEN 'not_null:zip_code' END,
    CASE WHEN imb IS NULL THEN 'not_null:imb' END,
    CASE WHEN statement_gen_date IS NULL THEN 'not_null:statement_gen_date' END,
    CASE WHEN print_sla_date IS NULL THEN 'not_null:print_sla_date' END,
    CASE WHEN delivery_sla_date IS NULL THEN 'not_null:delivery_sla_date' END,
    CASE WHEN length(name) > 100 THEN 'max_len:name' END,
    CASE WHEN length(address_line_1) > 100 THEN 'max_len:address_line_1' END,
    CASE WHEN length(address_line_2) > 100 THEN 'max_len:address_line_2' END,
    CASE WHEN length(city) > 50 THEN 'max_len:city' END,
    CASE WHEN length(state) > 2 THEN 'max_len:state' END,
    CASE WHEN length(zip_code) > 11 THEN 'max_len:zip_code' END,
    CASE WHEN length(imb) > 31 THEN 'max_len:imb' END]) AS rule
  FROM mailpieces) WHERE rule IS NOT NULL"""

# DuckDB statement of the result of check_scan_constraints.
CHECK_SCAN_CONSTRAINTS_SQL = """
SELECT DISTINCT delivery_scan_id, rule FROM (
  SELECT delivery_scan_id, unnest([
    CASE WHEN imb IS NULL THEN 'not_null:imb' END,
    CASE WHEN scan_datetime IS NULL THEN 'not_null:scan_datetime' END,
    CASE WHEN scan_zipcode IS NULL THEN 'not_null:scan_zipcode' END,
    CASE WHEN delivery_status IS NULL THEN 'not_null:delivery_status' END,
    CASE WHEN is_returned IS NULL THEN 'not_null:is_returned' END,
    CASE WHEN is_forwarded IS NULL THEN 'not_null:is_forwarded' END,
    CASE WHEN length(imb) > 31 THEN 'max_len:imb' END,
    CASE WHEN length(scan_zipcode) > 11 THEN 'max_len:scan_zipcode' END,
    CASE WHEN length(delivery_status) > 20 THEN 'max_len:delivery_status' END,
    CASE WHEN length(forwarded_address) > 200 THEN 'max_len:forwarded_address' END,
    CASE WHEN is_returned NOT IN (0, 1) THEN 'bit:is_returned' END,
    CASE WHEN is_forwarded NOT IN (0, 1) THEN 'bit:is_forwarded' END]) AS rule
  FROM delivery_scans) WHERE rule IS NOT NULL"""

# DuckDB statement of the result of find_orphan_scans.
FIND_ORPHAN_SCANS_SQL = """
SELECT DISTINCT delivery_scan_id, imb FROM delivery_scans
WHERE imb IS NOT NULL AND imb NOT IN (SELECT imb FROM mailpieces WHERE imb IS NOT NULL)"""

# DuckDB statement of the result of sla_date_mismatches.
SLA_DATE_MISMATCHES_SQL = """
SELECT DISTINCT mailpiece_id, imb, statement_gen_date, print_sla_date, delivery_sla_date,
  statement_gen_date + INTERVAL 2 DAY AS expected_print_sla,
  statement_gen_date + INTERVAL 7 DAY AS expected_delivery_sla
FROM mailpieces
WHERE statement_gen_date IS NOT NULL AND (
  print_sla_date IS NULL OR print_sla_date <> statement_gen_date + INTERVAL 2 DAY OR
  delivery_sla_date IS NULL OR delivery_sla_date <> statement_gen_date + INTERVAL 7 DAY)"""

# DuckDB statement of the result of status_value_profile.
STATUS_VALUE_PROFILE_SQL = """
SELECT delivery_status, replace(upper(trim(delivery_status, ' ')), ' ', '_') AS normalized_status, count(*) AS rows,
  replace(upper(trim(delivery_status, ' ')), ' ', '_') IN ('IN_TRANSIT', 'OUT_FOR_DELIVERY', 'DELIVERED',
    'RETURN_IN_TRANSIT', 'RETURN_DELIVERED', 'FORWARD_IN_TRANSIT', 'FORWARD_DELIVERED', 'UNDELIVERABLE',
    'HELD_AT_FACILITY', 'MISSENT') AS known
FROM delivery_scans GROUP BY delivery_status"""

# DuckDB statement of the result of newest_mailpieces with its documented n of 100.
NEWEST_MAILPIECES_SQL = "SELECT DISTINCT * FROM mailpieces ORDER BY mailpiece_id DESC LIMIT 100"

# DuckDB statement of the result of id_bucket_counts with its default modulus of 100.
ID_BUCKET_COUNTS_SQL = """
SELECT mailpiece_id % 100 AS cohort, count(DISTINCT mailpiece_id) AS pieces FROM mailpieces GROUP BY 1"""


def find_duplicate_imbs(spark: SparkSession, root: str) -> DataFrame:
    """Barcodes carried by two or more parent ids (the UNIQUE rule as a report)."""
    return find_duplicate_keys(mail.pieces(spark, root), mail.KEY, distinct_col=mail.PIECE_ID)


def find_duplicate_scan_ids(spark: SparkSession, root: str) -> DataFrame:
    """Scan ids stored in more than one row (the primary key as a report)."""
    return find_duplicate_keys(mail.scans(spark, root), mail.SCAN_ID)


def _write_report(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    folder = new_work_dir(spark, label)
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def check_mailpiece_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the parent table's NOT NULL and length rules, written to a report folder."""
    v = check_columns(mail.pieces(spark, root), mail.PIECE_ID, PIECE_REQUIRED, PIECE_MAX_LEN)
    return _write_report(spark, v, "quality-mailpieces")


def check_scan_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the scan table's NOT NULL, length and bit rules, written to a report folder."""
    v = check_columns(mail.scans(spark, root), mail.SCAN_ID, SCAN_REQUIRED, SCAN_MAX_LEN, SCAN_BITS)
    return _write_report(spark, v, "quality-scans")


def find_orphan_scans(spark: SparkSession, root: str) -> DataFrame:
    """Scans whose barcode matches no parent row (the foreign key as a report)."""
    orphans = find_orphans(mail.scans(spark, root), mail.pieces(spark, root), mail.KEY)
    return orphans.select(mail.SCAN_ID, mail.KEY).dropDuplicates([mail.SCAN_ID])


def sla_date_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Parent rows whose SLA dates are not the statement date plus 2 and 7 days."""
    p = mail.pieces(spark, root).select(
        mail.PIECE_ID, mail.KEY, "statement_gen_date", "print_sla_date", "delivery_sla_date"
    ).dropDuplicates([mail.PIECE_ID])
    exp_print = shift_time("statement_gen_date", "DAY", 2)
    exp_delivery = shift_time("statement_gen_date", "DAY", 7)
    bad = (
        F.col("print_sla_date").isNull()
        | (F.col("print_sla_date") != exp_print)
        | F.col("delivery_sla_date").isNull()
        | (F.col("delivery_sla_date") != exp_delivery)
    )
    return p.where(F.col("statement_gen_date").isNotNull() & bad).select(
        "*", exp_print.alias("expected_print_sla"), exp_delivery.alias("expected_delivery_sla")
    )


def status_value_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each stored status spelling with its normalised form, frequency and whether it is known."""
    counts = mail.scans(spark, root).groupBy("delivery_status").agg(F.count(F.lit(1)).alias("rows"))
    norm = normalize_status("delivery_status")
    return counts.select(
        "delivery_status",
        norm.alias("normalized_status"),
        "rows",
        F.coalesce(norm.isin(*KNOWN_STATUSES), F.lit(False)).alias("known"),
    )


def newest_mailpieces(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` parent rows with the largest mailpiece_id, newest first; copies count once.

    Only the ids are deduplicated and cut to ``n`` first; the full rows are then
    fetched with a semi-join against at most ``n`` ids.
    """
    p = mail.pieces(spark, root)
    top_ids = newest_rows(p.select(mail.PIECE_ID).distinct(), mail.PIECE_ID, n)
    rows = p.join(F.broadcast(top_ids), mail.PIECE_ID, "left_semi").dropDuplicates([mail.PIECE_ID])
    return newest_rows(rows, mail.PIECE_ID, n).select(*mail.PIECE_COLS)


def id_bucket_counts(spark: SparkSession, root: str, modulus: int = 100) -> DataFrame:
    """Distinct parent ids per cohort ``mailpiece_id % modulus``."""
    ids = mail.pieces(spark, root).select(mail.PIECE_ID)
    return ids.groupBy(bucket_of(mail.PIECE_ID, modulus).alias("cohort")).agg(
        F.count_distinct(mail.PIECE_ID).alias("pieces")
    )
