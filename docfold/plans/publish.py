"""Publish what a sync changed, so that copies of the collection elsewhere can follow it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.plans import documents, mail
from docfold.plans.sync import target_store
from docfold.session import new_work_dir
from docfold.sinks.changelog import append_changes, to_changelog

_DATES_MS_SQL = ", ".join(f"'{c}': epoch_ms(CAST(n.{c} AS TIMESTAMP))" for c in mail.PIECE_DATES)

# DuckDB statement of the result of publish_document_changes at the default time.
PUBLISH_DOCUMENT_CHANGES_SQL = f"""
WITH o AS ({documents.FIND_DOCUMENT_BY_IMB_SQL}), n AS ({documents.SYNC_DOCUMENTS_SQL})
SELECT coalesce(n.imb, o.imb) AS imb_key,
  CASE WHEN o.imb IS NULL THEN 'insert' WHEN n.imb IS NULL THEN 'delete' ELSE 'replace' END AS op,
  CASE WHEN n.imb IS NOT NULL THEN to_json({{'imb': n.imb, 'mailpiece_id': n.mailpiece_id, 'cust_id': n.cust_id,
    'name': n.name, 'address': n.address, {_DATES_MS_SQL},
    'scans': list_transform(n.scans, lambda x: json(x))}})::VARCHAR END AS value
FROM o FULL JOIN n ON o.imb = n.imb
WHERE {" OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in mail.DOCUMENT_COLS)}"""


def _records(docs: DataFrame) -> DataFrame:
    """Stored documents as ``imb_key, value``, their days given as epoch milliseconds of midnight UTC."""
    docs = docs.withColumns({c: F.unix_date(c).cast("long") * 86_400_000 for c in mail.PIECE_DATES})
    return to_changelog(docs, mail.KEY, mail.DOCUMENT_COLS)


def publish_document_changes(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Sync the target, then append a record for each document that is new, differs or is gone.

    Consumers start from the stored documents in ``root`` and apply the records of
    ``<target>/changes`` in order of ``publication``. Returns the records that this
    call appended. Changes of a sync that stopped before it published them go out
    with the next one.
    """
    target = target or new_work_dir(spark, "published")
    documents.sync_documents(spark, root, as_of, target)
    start = _records(mail.documents_table(spark, root))
    now = _records(target_store(spark, target).read())
    return append_changes(now, start, f"{target}/changes", "imb_key").select("imb_key", "op", "value")
