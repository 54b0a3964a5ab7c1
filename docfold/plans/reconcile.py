"""Compare source and target scan by scan, so that what a migration lost or altered can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.time import ntz_literal
from docfold.operators.aggregate import latest_by_key
from docfold.operators.quality import diff_rows
from docfold.operators.retention import DEFAULT_TTL_DAYS, is_live
from docfold.plans import documents, mail
from docfold.plans.sync import target_store
from docfold.session import new_work_dir

_FIELDS = sorted(name for name, _ in mail.SCAN_ELEMENT if name != mail.SCAN_ID)
_DIFFS_SQL = ", ".join(f"CASE WHEN (s.j->'{f}') IS DISTINCT FROM (t.j->'{f}') THEN '{f}' END" for f in _FIELDS)

# DuckDB statement of the result of reconcile_scans at the default time.
RECONCILE_SCANS_SQL = f"""
WITH live AS (
  SELECT imb FROM (
    SELECT imb, arg_max(statement_gen_date, mailpiece_id) FILTER (WHERE statement_gen_date IS NOT NULL) AS d
    FROM mailpieces WHERE imb IS NOT NULL GROUP BY imb)
  WHERE d IS NULL OR CAST(d AS DATE) + INTERVAL 90 DAY > TIMESTAMP '{mail.DEFAULT_AS_OF}'),
s AS (SELECT imb, CAST(j->>'delivery_scan_id' AS BIGINT) AS id, j
      FROM (SELECT imb, CAST(unnest(scans) AS JSON) AS j FROM ({documents.COLLECT_SCAN_HISTORY_SQL})) SEMI JOIN live USING (imb)),
t AS (SELECT imb, CAST(j->>'delivery_scan_id' AS BIGINT) AS id, j
      FROM (SELECT imb, CAST(unnest(scans) AS JSON) AS j FROM ({documents.COMPACT_DOCUMENT_COLLECTION_SQL}))),
pairs AS (SELECT coalesce(s.imb, t.imb) AS imb, coalesce(s.id, t.id) AS delivery_scan_id,
            CASE WHEN t.imb IS NULL THEN 'missing' WHEN s.imb IS NULL THEN 'extra' ELSE 'changed' END AS finding,
            list_filter([{_DIFFS_SQL}], lambda x: x IS NOT NULL) AS diffs
          FROM (FROM s WHERE id IS NOT NULL) s FULL JOIN (FROM t WHERE id IS NOT NULL) t ON s.imb = t.imb AND s.id = t.id)
SELECT imb, delivery_scan_id, finding,
  CASE WHEN finding = 'changed' THEN list_sort(list_distinct(flatten(list(diffs)))) END AS changed_fields
FROM pairs WHERE finding <> 'changed' OR len(diffs) > 0 GROUP BY imb, delivery_scan_id, finding"""


def reconcile_scans(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Each scan that the live pieces' source rows and the compacted collection don't agree on.

    ``finding`` is missing (from the target), extra (only there) or changed, with
    the differing fields in ``changed_fields``. Repeated rows and elements count
    once; elements without an id are left out. A scan stored under a wrong barcode
    is extra there and missing under its own.
    """
    target = target or new_work_dir(spark, "reconciled")
    documents.compact_document_collection(spark, root, as_of, target)
    stored = target_store(spark, target).read().select(mail.KEY, F.explode("scans").alias("scan"))

    dates = mail.pieces(spark, root).select(mail.KEY, mail.PIECE_ID, "statement_gen_date")
    dates = latest_by_key(dates, mail.KEY, mail.PIECE_ID, ["statement_gen_date"])
    when = ntz_literal(mail.DEFAULT_AS_OF if as_of is None else as_of)
    live = dates.where(is_live("statement_gen_date", DEFAULT_TTL_DAYS, when)).select(mail.KEY)
    scans = mail.scans_in_log_form(mail.scans(spark, root)).select(mail.KEY, mail.scan_element_struct().alias("scan"))

    keys = [mail.KEY, mail.SCAN_ID]
    source = scans.join(live, mail.KEY, "left_semi").select(mail.KEY, "scan.*").where(F.col(mail.SCAN_ID).isNotNull())
    held = stored.select(mail.KEY, "scan.*").where(F.col(mail.SCAN_ID).isNotNull())
    return diff_rows(source, held, keys, _FIELDS).withColumnRenamed("change", "finding")
