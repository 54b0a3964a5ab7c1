"""Operational reports over pieces and their scans.

Most reports start from two per-barcode tables that are each one aggregation
over one table: the compacted pieces and a handful of facts about each
barcode's scans. Joining those two is one row to one row on ``imb``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.postal import mailer_id
from docfold.functions.text import FINAL_DELIVERY_STATUSES, normalize_status
from docfold.functions.time import hours_between, ntz_literal, to_epoch_millis
from docfold.operators.aggregate import DEFAULT_CHUNK_WIDTH, latest_by_key
from docfold.operators.schedule import expand_steps
from docfold.operators.sequence import id_chunk, with_previous
from docfold.operators.shape import label_by_rules
from docfold.operators.topk import top_k
from docfold.plans import mail
from docfold.plans.logs import USABLE_PIECE_RECORDS_SQL, USABLE_SCAN_RECORDS_SQL

# Width of a scan-time range (one day, in ms) when splitting a barcode's scans by time.
TIME_CHUNK_MS = 86_400_000


# DuckDB text shared by the result statements below.
_NORM = "replace(upper(trim(delivery_status, ' ')), ' ', '_')"


def _latest_sql(*cols: str) -> str:
    picks = ", ".join(
        f"arg_max({c}, mailpiece_id) FILTER (WHERE {c} IS NOT NULL AND mailpiece_id IS NOT NULL) AS {c}"
        for c in cols
    )
    return f"SELECT imb, max(mailpiece_id) AS mailpiece_id, {picks} FROM mailpieces WHERE imb IS NOT NULL GROUP BY imb"


_FIRST_DELIVERED_SQL = f"""SELECT imb, min(scan_datetime) FILTER (WHERE {_NORM} = 'DELIVERED') AS fd,
  min(scan_datetime) AS first_scan, bool_or(is_returned = 1) AS ret, bool_or(is_forwarded = 1) AS fwd
  FROM delivery_scans WHERE imb IS NOT NULL GROUP BY imb"""

# DuckDB statement of the result of sla_outcome_labels.
SLA_OUTCOME_LABELS_SQL = f"""
WITH p AS ({_latest_sql("delivery_sla_date")}), s AS ({_FIRST_DELIVERED_SQL})
SELECT p.imb, CASE WHEN s.imb IS NULL THEN 'NO_SCANS' WHEN fd <= delivery_sla_date THEN 'DELIVERED_ON_TIME'
  WHEN fd IS NOT NULL THEN 'DELIVERED_LATE' WHEN ret THEN 'RETURNED' WHEN fwd THEN 'FORWARDED' ELSE 'OPEN' END
  AS outcome, fd AS first_delivered_at
FROM p LEFT JOIN s USING (imb)"""

# DuckDB statement of the result of expected_scan_schedule with 6 steps 4 hours apart.
EXPECTED_SCAN_SCHEDULE_SQL = f"""
WITH p AS ({_latest_sql("statement_gen_date")})
SELECT imb, CAST(step AS INTEGER) AS step, statement_gen_date + step * INTERVAL 4 HOUR AS expected_at
FROM p, range(1, 7) t(step) WHERE statement_gen_date IS NOT NULL"""

# DuckDB statement of the result of sla_compliance_by_mailer.
SLA_COMPLIANCE_BY_MAILER_SQL = f"""
WITH p AS ({_latest_sql("delivery_sla_date")}), s AS ({_FIRST_DELIVERED_SQL}),
j AS (SELECT substr(p.imb, 6, 6) AS mailer_id, fd, fd <= delivery_sla_date AS ok FROM p LEFT JOIN s USING (imb))
SELECT mailer_id, count(*) AS pieces, count(fd) AS delivered, count(*) FILTER (WHERE ok) AS on_time,
  CASE WHEN count(fd) > 0 THEN (count(*) FILTER (WHERE ok)) / count(fd) END AS on_time_share
FROM j GROUP BY mailer_id"""

_TRANSIT_SQL = f"""
WITH p AS ({_latest_sql("statement_gen_date")}), s AS ({_FIRST_DELIVERED_SQL})
SELECT substr(p.imb, 6, 6) AS mailer_id, (epoch_ms(fd) - epoch_ms(statement_gen_date)) / 3600000.0 AS hours
FROM p JOIN s USING (imb) WHERE statement_gen_date IS NOT NULL AND fd IS NOT NULL"""

# DuckDB statement of the result of transit_time_stats.
TRANSIT_TIME_STATS_SQL = f"""
SELECT mailer_id, count(*) AS delivered, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM ({_TRANSIT_SQL}) GROUP BY mailer_id"""

# DuckDB statement of the result of undelivered_past_sla at the default time.
UNDELIVERED_PAST_SLA_SQL = f"""
WITH p AS ({_latest_sql("delivery_sla_date")}),
s AS (SELECT imb, count(*) FILTER (WHERE {_NORM} IN ('DELIVERED', 'RETURN_DELIVERED', 'FORWARD_DELIVERED')
        AND scan_datetime <= TIMESTAMP '{mail.DEFAULT_AS_OF}') AS fin,
        arg_max(delivery_status, delivery_scan_id) AS last_raw
      FROM delivery_scans WHERE imb IS NOT NULL GROUP BY imb)
SELECT p.imb, mailpiece_id, delivery_sla_date, replace(upper(trim(last_raw, ' ')), ' ', '_') AS last_status,
  CAST(floor((epoch_ms(TIMESTAMP '{mail.DEFAULT_AS_OF}') - epoch_ms(delivery_sla_date)) / 86400000) AS INTEGER)
    AS days_overdue
FROM p LEFT JOIN s USING (imb)
WHERE delivery_sla_date < TIMESTAMP '{mail.DEFAULT_AS_OF}' AND coalesce(fin, 0) = 0"""

_DISTINCT_SCANS_SQL = "SELECT DISTINCT * FROM delivery_scans WHERE imb IS NOT NULL"

# DuckDB statement of the result of out_of_order_scans.
OUT_OF_ORDER_SCANS_SQL = f"""
WITH l AS (SELECT imb, scan_datetime < lag(scan_datetime) OVER (PARTITION BY imb ORDER BY delivery_scan_id) AS late
           FROM ({_DISTINCT_SCANS_SQL}))
SELECT imb, count(*) AS scans, count(*) FILTER (WHERE late) AS out_of_order FROM l GROUP BY imb
HAVING count(*) FILTER (WHERE late) > 0"""

# DuckDB statement of the result of forwarding_address_changes.
FORWARDING_ADDRESS_CHANGES_SQL = f"""
SELECT imb, count(DISTINCT forwarded_address) AS addresses,
  arg_min(forwarded_address, delivery_scan_id) AS first_address,
  arg_max(forwarded_address, delivery_scan_id) AS latest_address
FROM ({_DISTINCT_SCANS_SQL}) WHERE forwarded_address IS NOT NULL GROUP BY imb
HAVING count(DISTINCT forwarded_address) >= 2"""

# DuckDB statement of the result of daily_scan_volume.
DAILY_SCAN_VOLUME_SQL = f"""
SELECT CAST(scan_datetime AS DATE) AS scan_day, {_NORM} AS status, count(DISTINCT delivery_scan_id) AS scans
FROM delivery_scans GROUP BY 1, 2"""

# DuckDB statement of the result of top_scan_zips with k = 10.
TOP_SCAN_ZIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY scans DESC, scan_zipcode) AS INTEGER) AS rank, scan_zipcode, scans
FROM (SELECT scan_zipcode, count(DISTINCT delivery_scan_id) AS scans FROM delivery_scans GROUP BY 1)
QUALIFY rank <= 10"""

# DuckDB statement of the result of pieces_without_scans.
PIECES_WITHOUT_SCANS_SQL = f"""
SELECT imb, mailpiece_id, statement_gen_date FROM ({_latest_sql("statement_gen_date")})
WHERE imb NOT IN (SELECT imb FROM delivery_scans WHERE imb IS NOT NULL)"""

# DuckDB statement of the result of first_scan_latency.
FIRST_SCAN_LATENCY_SQL = f"""
WITH p AS ({_latest_sql("statement_gen_date")}), s AS ({_FIRST_DELIVERED_SQL})
SELECT imb, first_scan AS first_scan_at, (epoch_ms(first_scan) - epoch_ms(statement_gen_date)) / 3600000.0 AS hours
FROM p JOIN s USING (imb) WHERE statement_gen_date IS NOT NULL"""

# DuckDB statement of the result of scan_status_transitions.
SCAN_STATUS_TRANSITIONS_SQL = f"""
WITH t AS (SELECT lag({_NORM}) OVER (PARTITION BY imb ORDER BY delivery_scan_id) AS from_status,
                  {_NORM} AS to_status FROM ({_DISTINCT_SCANS_SQL}))
SELECT from_status, to_status, count(*) AS transitions FROM t WHERE from_status IS NOT NULL GROUP BY 1, 2"""

# DuckDB statement of the result of longest_scan_histories with k = 20.
LONGEST_SCAN_HISTORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY scans DESC, imb) AS INTEGER) AS rank, imb, scans
FROM (SELECT imb, count(DISTINCT delivery_scan_id) AS scans FROM delivery_scans WHERE imb IS NOT NULL GROUP BY 1)
QUALIFY rank <= 20"""

# DuckDB statement of the result of hot_imbs with a minimum share of 0.01.
HOT_IMBS_SQL = """
WITH t AS (SELECT count(DISTINCT delivery_scan_id) AS n FROM delivery_scans),
c AS (SELECT imb, count(DISTINCT delivery_scan_id) AS scans FROM delivery_scans WHERE imb IS NOT NULL GROUP BY imb)
SELECT imb, scans, scans / t.n AS share FROM c, t WHERE scans / t.n >= 0.01"""

# DuckDB statement of the result of customer_delivery_summary.
CUSTOMER_DELIVERY_SUMMARY_SQL = f"""
WITH p AS ({_latest_sql("cust_id")}), s AS ({_FIRST_DELIVERED_SQL})
SELECT cust_id, count(*) AS pieces, count(fd) AS delivered, count(*) FILTER (WHERE ret) AS returned,
  count(*) FILTER (WHERE fwd) AS forwarded
FROM p LEFT JOIN s USING (imb) GROUP BY cust_id"""

# DuckDB statement of the result of scan_gap_max.
SCAN_GAP_MAX_SQL = f"""
WITH g AS (SELECT imb, scan_datetime,
             lag(scan_datetime) OVER (PARTITION BY imb ORDER BY scan_datetime, delivery_scan_id) AS prev
           FROM (SELECT DISTINCT imb, delivery_scan_id, scan_datetime FROM ({_DISTINCT_SCANS_SQL}))),
h AS (SELECT imb, prev, epoch_ms(scan_datetime) - epoch_ms(prev) AS gap FROM g WHERE prev IS NOT NULL),
m AS (SELECT imb, max(gap) AS mg FROM h GROUP BY imb)
SELECT imb, mg / 3600000.0 AS max_gap_hours, min(prev) AS gap_start
FROM h JOIN m USING (imb) WHERE gap = mg GROUP BY imb, mg"""

# DuckDB statement of the result of monthly_mailer_volume.
MONTHLY_MAILER_VOLUME_SQL = f"""
SELECT substr(imb, 6, 6) AS mailer_id, CAST(date_trunc('month', statement_gen_date) AS DATE) AS month,
  count(*) AS pieces
FROM ({_latest_sql("statement_gen_date")}) WHERE statement_gen_date IS NOT NULL GROUP BY 1, 2"""

# DuckDB statement of the result of scan_dwell_by_zip.
SCAN_DWELL_BY_ZIP_SQL = f"""
WITH d AS (SELECT DISTINCT imb, delivery_scan_id, scan_datetime, scan_zipcode FROM ({_DISTINCT_SCANS_SQL})),
n AS (SELECT scan_zipcode, scan_datetime,
        lead(scan_datetime) OVER (PARTITION BY imb ORDER BY scan_datetime, delivery_scan_id) AS next_at
      FROM d),
h AS (SELECT scan_zipcode, (epoch_ms(next_at) - epoch_ms(scan_datetime)) / 3600000.0 AS hours
      FROM n WHERE next_at IS NOT NULL)
SELECT scan_zipcode, count(*) AS departures, avg(hours) AS avg_hours, max(hours) AS max_hours
FROM h GROUP BY scan_zipcode"""

# DuckDB statement of the result of scans_before_parent.
SCANS_BEFORE_PARENT_SQL = f"""
WITH s AS (SELECT delivery_scan_id, min(imb) AS imb, min(published_at) AS first_published
           FROM ({USABLE_SCAN_RECORDS_SQL}) WHERE delivery_scan_id IS NOT NULL AND imb IS NOT NULL GROUP BY 1),
p AS (SELECT imb, min(published_at) AS parent_published FROM ({USABLE_PIECE_RECORDS_SQL})
      WHERE imb IS NOT NULL GROUP BY imb)
SELECT s.delivery_scan_id, s.imb, first_published, parent_published FROM s LEFT JOIN p USING (imb)
WHERE s.imb NOT IN (SELECT imb FROM mailpieces WHERE imb IS NOT NULL)
  AND (parent_published IS NULL OR parent_published > first_published)"""


def _delivered():
    return normalize_status("delivery_status") == F.lit("DELIVERED")


def piece_fields(spark: SparkSession, root: str, cols) -> DataFrame:
    """Per barcode, the latest non-NULL value of each column by mailpiece_id."""
    p = mail.pieces(spark, root).select(mail.KEY, mail.PIECE_ID, *[c for c in cols if c != mail.PIECE_ID])
    return latest_by_key(p, mail.KEY, mail.PIECE_ID, list(cols))


def scan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Per barcode: first delivery, first scan, any return, any forward, last status by id."""
    s = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull())
    return s.groupBy(mail.KEY).agg(
        F.min(F.when(_delivered(), F.col("scan_datetime"))).alias("first_delivered_at"),
        F.max(F.coalesce(_delivered(), F.lit(False))).alias("delivered"),
        F.lit(True).alias("scanned"),
        F.min("scan_datetime").alias("first_scan_at"),
        F.max(F.col("is_returned") == 1).alias("any_returned"),
        F.max(F.col("is_forwarded") == 1).alias("any_forwarded"),
        F.max(F.struct(F.col(mail.SCAN_ID), F.col("delivery_status"))).getField("delivery_status").alias("last_status"),
    )


def _pieces_with_facts(spark: SparkSession, root: str, cols) -> DataFrame:
    return piece_fields(spark, root, cols).join(scan_facts(spark, root), mail.KEY, "left")


def sla_outcome_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each piece's outcome against its delivery SLA, by the first matching rule."""
    j = _pieces_with_facts(spark, root, ["delivery_sla_date"])
    has_scans = F.coalesce("scanned", F.lit(False))
    outcome = label_by_rules(
        [
            ("NO_SCANS", ~has_scans),
            ("DELIVERED_ON_TIME", F.coalesce(F.col("first_delivered_at") <= F.col("delivery_sla_date"), F.lit(False))),
            ("DELIVERED_LATE", F.coalesce("delivered", F.lit(False))),
            ("RETURNED", F.coalesce(F.col("any_returned"), F.lit(False))),
            ("FORWARDED", F.coalesce(F.col("any_forwarded"), F.lit(False))),
        ],
        default="OPEN",
    )
    return j.select(mail.KEY, outcome.alias("outcome"), "first_delivered_at")


def expected_scan_schedule(spark: SparkSession, root: str, steps: int = 6, every_hours: int = 4) -> DataFrame:
    """Each piece fanned out to ``steps`` expected scan times, ``every_hours`` apart."""
    p = piece_fields(spark, root, ["statement_gen_date"])
    return expand_steps(p, "statement_gen_date", steps, every_hours).select(mail.KEY, "step", "expected_at")


def sla_compliance_by_mailer(spark: SparkSession, root: str) -> DataFrame:
    """Per mailer: pieces, delivered pieces, on-time pieces and the on-time share."""
    j = _pieces_with_facts(spark, root, ["delivery_sla_date"])
    delivered = F.coalesce("delivered", F.lit(False))
    on_time = delivered & F.coalesce(F.col("first_delivered_at") <= F.col("delivery_sla_date"), F.lit(False))
    agg = j.groupBy(mailer_id(mail.KEY).alias("mailer_id")).agg(
        F.count(F.lit(1)).alias("pieces"),
        F.count_if(delivered).alias("delivered"),
        F.count_if(on_time).alias("on_time"),
    )
    return agg.withColumn(
        "on_time_share", F.when(F.col("delivered") > 0, F.col("on_time") / F.col("delivered"))
    )


def transit_times(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered piece with a statement date: its mailer and hours to first delivery."""
    j = _pieces_with_facts(spark, root, ["statement_gen_date"])
    counted = j.where(F.col("statement_gen_date").isNotNull() & F.col("first_delivered_at").isNotNull())
    return counted.select(
        mail.KEY,
        mailer_id(mail.KEY).alias("mailer_id"),
        hours_between("statement_gen_date", "first_delivered_at").alias("hours"),
    )


def transit_time_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per mailer: delivered pieces and the mean and largest hours to first delivery."""
    return transit_times(spark, root).groupBy("mailer_id").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )


def approx_transit_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per mailer: delivered pieces and approximate median and 95th percentile of transit hours.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy of the group size) and returns values that occur in the data.
    """
    q = F.percentile_approx("hours", [0.5, 0.95], accuracy)
    return transit_times(spark, root).groupBy("mailer_id").agg(
        F.count(F.lit(1)).alias("delivered"), q.alias("_q")
    ).select("mailer_id", "delivered", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p95_hours"))


def undelivered_past_sla(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Open pieces past their delivery SLA at ``as_of``, with last status and days overdue."""
    when = ntz_literal(as_of or mail.DEFAULT_AS_OF)
    p = piece_fields(spark, root, [mail.PIECE_ID, "delivery_sla_date"]).where(F.col("delivery_sla_date") < when)
    s = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull())
    final = normalize_status("delivery_status").isin(*FINAL_DELIVERY_STATUSES) & (F.col("scan_datetime") <= when)
    facts = s.groupBy(mail.KEY).agg(
        F.count_if(final).alias("_finished"),
        F.max(F.struct(F.col(mail.SCAN_ID), F.col("delivery_status"))).getField("delivery_status").alias("_last"),
    )
    j = p.join(facts, mail.KEY, "left").where(F.coalesce(F.col("_finished"), F.lit(0)) == 0)
    return j.select(
        mail.KEY,
        mail.PIECE_ID,
        "delivery_sla_date",
        normalize_status("_last").alias("last_status"),
        F.timestamp_diff("DAY", F.col("delivery_sla_date"), when).cast("int").alias("days_overdue"),
    )


def _distinct_scans(spark: SparkSession, root: str) -> DataFrame:
    """One row per (barcode, scan id): copies of a row collapse."""
    s = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull())
    return s.dropDuplicates([mail.KEY, mail.SCAN_ID])


def out_of_order_scans(spark: SparkSession, root: str) -> DataFrame:
    """Per barcode, scans that arrived after a scan with a later scan time."""
    s = _distinct_scans(spark, root).select(mail.KEY, mail.SCAN_ID, "scan_datetime")
    s = with_previous(s, mail.KEY, [mail.SCAN_ID], ["scan_datetime"], id_chunk(mail.SCAN_ID, DEFAULT_CHUNK_WIDTH))
    late = F.coalesce(F.col("scan_datetime") < F.col("prev_scan_datetime"), F.lit(False))
    return (
        s.groupBy(mail.KEY)
        .agg(F.count(F.lit(1)).alias("scans"), F.count_if(late).alias("out_of_order"))
        .where(F.col("out_of_order") > 0)
    )


def scan_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often each normalised status follows another within a piece, by arrival order."""
    s = _distinct_scans(spark, root).select(mail.KEY, mail.SCAN_ID, normalize_status("delivery_status").alias("status"))
    s = s.withColumn("_scan", F.lit(1))
    s = with_previous(s, mail.KEY, [mail.SCAN_ID], ["status", "_scan"], id_chunk(mail.SCAN_ID, DEFAULT_CHUNK_WIDTH))
    return (
        s.where(F.col("prev__scan").isNotNull())
        .groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def scan_gap_max(spark: SparkSession, root: str) -> DataFrame:
    """Per piece, the longest time between consecutive scans (by scan time) and where it starts."""
    s = _distinct_scans(spark, root).select(mail.KEY, mail.SCAN_ID, "scan_datetime")
    chunk = F.floor(to_epoch_millis("scan_datetime") / F.lit(TIME_CHUNK_MS))
    s = with_previous(s, mail.KEY, ["scan_datetime", mail.SCAN_ID], ["scan_datetime"], chunk)
    gaps = s.where(F.col("prev_scan_datetime").isNotNull()).select(
        mail.KEY,
        F.timestamp_diff("MICROSECOND", F.col("prev_scan_datetime"), F.col("scan_datetime")).alias("_gap"),
        F.col("prev_scan_datetime").alias("_start"),
    )
    widest = F.struct((-F.col("_gap")).alias("neg_gap"), F.col("_start").alias("start"))
    best = gaps.groupBy(mail.KEY).agg(F.min(widest).alias("_b"))
    return best.select(
        mail.KEY,
        (-F.col("_b.neg_gap") / F.lit(3_600_000_000.0)).alias("max_gap_hours"),
        F.col("_b.start").alias("gap_start"),
    )


def forwarding_address_changes(spark: SparkSession, root: str) -> DataFrame:
    """Pieces whose scans carry two or more forwarding addresses, with the first and latest."""
    s = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull() & F.col("forwarded_address").isNotNull())
    pair = F.struct(F.col(mail.SCAN_ID), F.col("forwarded_address"))
    return (
        s.groupBy(mail.KEY)
        .agg(
            F.count_distinct("forwarded_address").alias("addresses"),
            F.min(pair).getField("forwarded_address").alias("first_address"),
            F.max(pair).getField("forwarded_address").alias("latest_address"),
        )
        .where(F.col("addresses") >= 2)
    )


def daily_scan_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scans per UTC day of scan time and normalised status."""
    s = mail.scans(spark, root)
    return s.groupBy(
        F.col("scan_datetime").cast("date").alias("scan_day"), normalize_status("delivery_status").alias("status")
    ).agg(F.count_distinct(mail.SCAN_ID).alias("scans"))


def top_scan_zips(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` scanning ZIP codes with the most distinct scans."""
    per_zip = mail.scans(spark, root).groupBy("scan_zipcode").agg(F.count_distinct(mail.SCAN_ID).alias("scans"))
    ranked = top_k(per_zip, [F.col("scans").desc(), F.col("scan_zipcode").asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "scan_zipcode", "scans")


def pieces_without_scans(spark: SparkSession, root: str) -> DataFrame:
    """Pieces with no scan at all: the left join's empty side."""
    p = piece_fields(spark, root, [mail.PIECE_ID, "statement_gen_date"])
    scanned = mail.scans(spark, root).select(mail.KEY).where(F.col(mail.KEY).isNotNull())
    return p.join(scanned, mail.KEY, "left_anti").select(mail.KEY, mail.PIECE_ID, "statement_gen_date")


def first_scan_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per scanned piece, hours from statement to its earliest scan by time."""
    j = _pieces_with_facts(spark, root, ["statement_gen_date"])
    j = j.where(F.col("statement_gen_date").isNotNull() & F.col("first_scan_at").isNotNull())
    return j.select(mail.KEY, "first_scan_at", hours_between("statement_gen_date", "first_scan_at").alias("hours"))


def scan_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct scan ids per non-NULL barcode."""
    s = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull())
    return s.groupBy(mail.KEY).agg(F.count_distinct(mail.SCAN_ID).alias("scans"))


def longest_scan_histories(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` barcodes with the most distinct scans: the largest documents."""
    ranked = top_k(scan_counts(spark, root), [F.col("scans").desc(), F.col(mail.KEY).asc()], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), mail.KEY, "scans")


def hot_imbs(spark: SparkSession, root: str, min_share: float = 0.01) -> DataFrame:
    """Barcodes holding at least ``min_share`` of all distinct scans."""
    total = mail.scans(spark, root).agg(F.count_distinct(mail.SCAN_ID)).scalar()
    share = F.col("scans") / total
    return scan_counts(spark, root).where(share >= F.lit(min_share)).select(mail.KEY, "scans", share.alias("share"))


def customer_delivery_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: pieces sent, delivered, returned and forwarded."""
    j = _pieces_with_facts(spark, root, ["cust_id"])
    return j.where(F.col("cust_id").isNotNull()).groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("pieces"),
        F.count_if(F.coalesce("delivered", F.lit(False))).alias("delivered"),
        F.count_if(F.coalesce(F.col("any_returned"), F.lit(False))).alias("returned"),
        F.count_if(F.coalesce(F.col("any_forwarded"), F.lit(False))).alias("forwarded"),
    )


def monthly_mailer_volume(spark: SparkSession, root: str) -> DataFrame:
    """Pieces per mailer and month of statement."""
    p = piece_fields(spark, root, ["statement_gen_date"]).where(F.col("statement_gen_date").isNotNull())
    month = F.trunc(F.col("statement_gen_date").cast("date"), "month")
    return p.groupBy(mailer_id(mail.KEY).alias("mailer_id"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("pieces")
    )


def approx_distinct_pieces_per_zip(spark: SparkSession, root: str, buckets_log2: int = 14) -> DataFrame:
    """Approximate distinct barcodes per scanning ZIP (HyperLogLog sketches, nearly exact for small counts)."""
    s = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull())
    return s.groupBy("scan_zipcode").agg(F.hll_sketch_estimate(F.hll_sketch_agg(mail.KEY, buckets_log2)).alias("pieces"))


def scans_before_parent(spark: SparkSession, root: str) -> DataFrame:
    """Scans published before any record of their piece, for pieces not in the landed table."""
    scans = mail.usable_scan_records(spark, root, keep=("log_offset", "published_at"))
    scans = scans.where(F.col(mail.SCAN_ID).isNotNull() & F.col(mail.KEY).isNotNull())
    first = scans.groupBy(mail.SCAN_ID).agg(
        F.min(mail.KEY).alias(mail.KEY), F.min("published_at").alias("first_published")
    )
    parents = mail.usable_piece_records(spark, root, keep=("log_offset", "published_at"))
    parent_first = (
        parents.where(F.col(mail.KEY).isNotNull())
        .groupBy(mail.KEY)
        .agg(F.min("published_at").alias("parent_published"))
    )
    landed = mail.pieces(spark, root).select(mail.KEY).where(F.col(mail.KEY).isNotNull())
    j = first.join(landed, mail.KEY, "left_anti").join(parent_first, mail.KEY, "left")
    keep = F.col("parent_published").isNull() | (F.col("parent_published") > F.col("first_published"))
    return j.where(keep).select(mail.SCAN_ID, mail.KEY, "first_published", "parent_published")


def scan_dwell_by_zip(spark: SparkSession, root: str) -> DataFrame:
    """Per scanning ZIP, how long pieces stay there before their next scan.

    Each piece's distinct scans are ordered by scan time (ties by id); the time
    from a scan to the piece's next scan is a dwell at the first scan's ZIP. The
    last scan of a piece has no dwell yet. ``departures`` counts dwells, with
    their mean and largest length in hours.
    """
    s = _distinct_scans(spark, root).select(mail.KEY, mail.SCAN_ID, "scan_datetime", "scan_zipcode")
    chunk = F.floor(to_epoch_millis("scan_datetime") / F.lit(TIME_CHUNK_MS))
    s = with_previous(s, mail.KEY, ["scan_datetime", mail.SCAN_ID], ["scan_datetime", "scan_zipcode"], chunk)
    dwell = s.where(F.col("prev_scan_datetime").isNotNull()).select(
        F.col("prev_scan_zipcode").alias("scan_zipcode"),
        hours_between("prev_scan_datetime", "scan_datetime").alias("hours"),
    )
    return dwell.groupBy("scan_zipcode").agg(
        F.count(F.lit(1)).alias("departures"),
        F.avg("hours").alias("avg_hours"),
        F.max("hours").alias("max_hours"),
    )
