"""Document jobs: build, publish, upsert, expire, sync and check piece documents.

Every function takes ``(spark, root)``, where ``root`` holds the tables as
``<root>/<name>.parquet``, plus optional parameters, and returns a DataFrame.
Jobs that maintain a target return its documents. With ``target`` they go on with
the collection in that folder; otherwise each call starts a new one under the
session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.time import ntz_literal, to_epoch_millis
from docfold.operators.aggregate import DEFAULT_HOT_KEY_ROWS, NO_HOT_KEYS, find_hot_keys, latest_by_key
from docfold.operators.quality import diff_collections, reconcile_counts as count_pair
from docfold.operators.retention import DEFAULT_TTL_DAYS, is_live
from docfold.operators.shape import business_key, find_documents, project_document as with_key_column
from docfold.plans import mail
from docfold.plans.sync import poll_sources, target_store
from docfold.plans.logs import USABLE_PIECE_RECORDS_SQL, USABLE_SCAN_RECORDS_SQL
from docfold.session import new_work_dir
from docfold.sources.tables import incremental_scan, read_table, table_path
from docfold.sinks.changelog import to_changelog, to_changelog_in_parts, write_changelog
from docfold.sinks.store import DocumentStore

# DuckDB text shared by the result statements below: the two landed tables
# compacted and folded the way the document job does it.
_PIECES_LATEST_SQL = """
  SELECT imb, max(mailpiece_id) AS mailpiece_id,
    arg_max(cust_id, mailpiece_id) FILTER (WHERE cust_id IS NOT NULL) AS cust_id,
    arg_max(name, mailpiece_id) FILTER (WHERE name IS NOT NULL) AS name,
    arg_max(address_line_1, mailpiece_id) FILTER (WHERE address_line_1 IS NOT NULL) AS address_line_1,
    arg_max(address_line_2, mailpiece_id) FILTER (WHERE address_line_2 IS NOT NULL) AS address_line_2,
    arg_max(city, mailpiece_id) FILTER (WHERE city IS NOT NULL) AS city,
    arg_max(state, mailpiece_id) FILTER (WHERE state IS NOT NULL) AS state,
    arg_max(zip_code, mailpiece_id) FILTER (WHERE zip_code IS NOT NULL) AS zip_code,
    arg_max(statement_gen_date, mailpiece_id) FILTER (WHERE statement_gen_date IS NOT NULL) AS statement_gen_date,
    arg_max(print_sla_date, mailpiece_id) FILTER (WHERE print_sla_date IS NOT NULL) AS print_sla_date,
    arg_max(delivery_sla_date, mailpiece_id) FILTER (WHERE delivery_sla_date IS NOT NULL) AS delivery_sla_date
  FROM mailpieces WHERE imb IS NOT NULL GROUP BY imb"""

_SCAN_TEXT_SQL = """to_json({'delivery_scan_id': delivery_scan_id,
      'scan_datetime': epoch_ms(scan_datetime), 'scan_zipcode': scan_zipcode,
      'delivery_status': delivery_status,
      'is_returned': coalesce(is_returned = 1, false), 'is_forwarded': coalesce(is_forwarded = 1, false),
      'forwarded_address': forwarded_address, 'return_start_date': epoch_ms(return_start_date),
      'forward_start_date': epoch_ms(forward_start_date)})::VARCHAR"""

_HISTORY_SQL = f"""
  SELECT imb, list({_SCAN_TEXT_SQL} ORDER BY delivery_scan_id) AS scans
  FROM (SELECT DISTINCT * FROM delivery_scans) WHERE imb IS NOT NULL GROUP BY imb"""

# DuckDB statement of the result of denormalize_mailpieces, for DuckDB over the landed tables.
DENORMALIZE_MAILPIECES_SQL = f"""
WITH p AS ({_PIECES_LATEST_SQL}), s AS ({_HISTORY_SQL})
SELECT p.imb, mailpiece_id, cust_id, name,
  {{'address_line_1': address_line_1, 'address_line_2': address_line_2, 'city': city,
    'state': state, 'zip_code': zip_code}} AS address,
  epoch_ms(statement_gen_date) AS statement_gen_date, epoch_ms(print_sla_date) AS print_sla_date,
  epoch_ms(delivery_sla_date) AS delivery_sla_date, s.scans
FROM p LEFT JOIN s USING (imb)"""

# DuckDB statement of the result of project_document.
PROJECT_DOCUMENT_SQL = f"SELECT imb AS imb_key, * FROM ({DENORMALIZE_MAILPIECES_SQL})"

# DuckDB statement of the result of collect_scan_history.
COLLECT_SCAN_HISTORY_SQL = _HISTORY_SQL

# DuckDB statement of the result of latest_status.
LATEST_STATUS_SQL = """
WITH last AS (
  SELECT imb, arg_max(delivery_status, delivery_scan_id) AS latest_status,
         epoch_ms(arg_max(scan_datetime, delivery_scan_id)) AS latest_scan_datetime
  FROM delivery_scans WHERE imb IS NOT NULL GROUP BY imb)
SELECT p.imb, latest_status, latest_scan_datetime
FROM (SELECT DISTINCT imb FROM mailpieces WHERE imb IS NOT NULL) p LEFT JOIN last USING (imb)"""

# DuckDB statement of the result of status_distribution.
STATUS_DISTRIBUTION_SQL = """
WITH last AS (
  SELECT imb, arg_max({'s': delivery_status}, delivery_scan_id) AS s
  FROM delivery_scans WHERE imb IS NOT NULL GROUP BY imb),
p AS (SELECT DISTINCT imb FROM mailpieces WHERE imb IS NOT NULL),
j AS (SELECT CASE WHEN last.imb IS NULL THEN 'NO_SCANS' ELSE s.s END AS status FROM p LEFT JOIN last ON p.imb = last.imb)
SELECT status, count(*) AS pieces, count(*) / (SELECT count(*) FROM j) AS share FROM j GROUP BY status"""

# DuckDB statement of the result of document_ids.
DOCUMENT_IDS_SQL = "SELECT {'imb': imb} AS doc_id, imb FROM mail_documents"


# DuckDB text of the landed tables in log form (times as epoch ms).
_PIECES_MS_SQL = """SELECT mailpiece_id, cust_id, name, address_line_1, address_line_2, city, state, zip_code, imb,
  epoch_ms(statement_gen_date) AS statement_gen_date, epoch_ms(print_sla_date) AS print_sla_date,
  epoch_ms(delivery_sla_date) AS delivery_sla_date FROM mailpieces"""
_SCANS_MS_SQL = """SELECT delivery_scan_id, imb, epoch_ms(scan_datetime) AS scan_datetime, scan_zipcode,
  delivery_status, is_returned, is_forwarded, forwarded_address, epoch_ms(return_start_date) AS return_start_date,
  epoch_ms(forward_start_date) AS forward_start_date FROM delivery_scans"""

_LATEST = ", ".join(
    f"arg_max({c}, mailpiece_id) FILTER (WHERE {c} IS NOT NULL AND mailpiece_id IS NOT NULL) AS {c}"
    for c in mail.PIECE_COLS
    if c not in (mail.KEY, mail.PIECE_ID)
)
_STORED_SCAN_TEXT = """list_transform(scans, lambda x: to_json({'delivery_scan_id': x.delivery_scan_id,
  'scan_datetime': x.scan_datetime, 'scan_zipcode': x.scan_zipcode, 'delivery_status': x.delivery_status,
  'is_returned': x.is_returned, 'is_forwarded': x.is_forwarded, 'forwarded_address': x.forwarded_address,
  'return_start_date': x.return_start_date, 'forward_start_date': x.forward_start_date})::VARCHAR)"""


def documents_sql(pieces_sql: str, scans_sql: str, as_days: bool) -> str:
    """DuckDB text of the documents over parent and scan rows in log form."""
    def day(c: str) -> str:
        return f"DATE '1970-01-01' + CAST(floor({c} / 86400000) AS INTEGER)" if as_days else c

    return f"""
WITH p AS (SELECT imb, max(mailpiece_id) AS mailpiece_id, {_LATEST}
           FROM ({pieces_sql}) WHERE imb IS NOT NULL GROUP BY imb),
s AS (SELECT imb, list(to_json({{'delivery_scan_id': delivery_scan_id, 'scan_datetime': scan_datetime,
        'scan_zipcode': scan_zipcode, 'delivery_status': delivery_status,
        'is_returned': coalesce(is_returned = 1, false), 'is_forwarded': coalesce(is_forwarded = 1, false),
        'forwarded_address': forwarded_address, 'return_start_date': return_start_date,
        'forward_start_date': forward_start_date}})::VARCHAR ORDER BY delivery_scan_id) AS scans
      FROM (SELECT DISTINCT {", ".join(mail.SCAN_COLS)} FROM ({scans_sql}))
      WHERE imb IS NOT NULL AND delivery_scan_id IS NOT NULL
      GROUP BY imb)
SELECT p.imb, mailpiece_id, cust_id, name,
  {{'address_line_1': address_line_1, 'address_line_2': address_line_2, 'city': city, 'state': state,
    'zip_code': zip_code}} AS address,
  {day("statement_gen_date")} AS statement_gen_date, {day("print_sla_date")} AS print_sla_date,
  {day("delivery_sla_date")} AS delivery_sla_date, s.scans
FROM p LEFT JOIN s USING (imb)"""


def _all_sources_sql(landed: str, usable: str, id_col: str, cols) -> str:
    """Landed rows and usable log records, one per id: landed first, then the lowest offset."""
    names = ", ".join(cols)
    return f"""SELECT {names} FROM (
  SELECT *, row_number() OVER (PARTITION BY {id_col} ORDER BY rk) AS rn FROM (
    SELECT {names}, -1 AS rk FROM ({landed}) UNION ALL SELECT {names}, log_offset AS rk FROM ({usable})))
WHERE rn = 1 AND {id_col} IS NOT NULL"""


_LIVE = "(statement_gen_date IS NULL OR statement_gen_date + INTERVAL 90 DAY > TIMESTAMP '{as_of}')"
_STORED_DOCS_SQL = f"""SELECT imb, mailpiece_id, cust_id, name, address, statement_gen_date, print_sla_date,
  delivery_sla_date, {_STORED_SCAN_TEXT} AS scans FROM mail_documents"""
_ALL_DOCS_SQL = documents_sql(
    _all_sources_sql(_PIECES_MS_SQL, USABLE_PIECE_RECORDS_SQL, mail.PIECE_ID, mail.PIECE_COLS),
    _all_sources_sql(_SCANS_MS_SQL, USABLE_SCAN_RECORDS_SQL, mail.SCAN_ID, mail.SCAN_COLS),
    True,
)

# DuckDB statement of the result of find_document_by_imb without a filter.
FIND_DOCUMENT_BY_IMB_SQL = _STORED_DOCS_SQL

# DuckDB statement of the result of expire_documents at the default time.
EXPIRE_DOCUMENTS_SQL = f"SELECT * FROM ({_STORED_DOCS_SQL}) WHERE {_LIVE.format(as_of=mail.DEFAULT_AS_OF)}"

# DuckDB statement of the result of compact_document_collection at the default time.
COMPACT_DOCUMENT_COLLECTION_SQL = f"""
WITH newest AS (
  SELECT * EXCLUDE (change_id, batch_id) FROM document_batches WHERE imb IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY imb ORDER BY batch_id DESC, change_id DESC) = 1
), folded AS (
  SELECT * FROM newest
  UNION ALL BY NAME SELECT d.* FROM mail_documents d ANTI JOIN newest USING (imb)
)
SELECT * FROM ({_STORED_DOCS_SQL.replace("mail_documents", "folded")})
WHERE {_LIVE.format(as_of=mail.DEFAULT_AS_OF)}"""

# DuckDB statement of the result of rebuild_document_collection at the default time.
REBUILD_DOCUMENT_COLLECTION_SQL = (
    f"SELECT * FROM ({documents_sql(_PIECES_MS_SQL, _SCANS_MS_SQL, True)}) "
    f"WHERE {_LIVE.format(as_of=mail.DEFAULT_AS_OF)}"
)

# DuckDB statement of the result of upsert_documents.
UPSERT_DOCUMENTS_SQL = f"""
WITH fresh AS (SELECT * FROM ({_ALL_DOCS_SQL})
               WHERE imb IN (SELECT imb FROM ({USABLE_PIECE_RECORDS_SQL}) WHERE imb IS NOT NULL))
SELECT * FROM fresh
UNION ALL SELECT * FROM ({_STORED_DOCS_SQL}) WHERE imb NOT IN (SELECT imb FROM fresh)"""

# DuckDB statement of the result of sync_documents at the default time.
SYNC_DOCUMENTS_SQL = f"""
WITH fresh AS (SELECT * FROM ({_ALL_DOCS_SQL})),
merged AS (SELECT * FROM fresh
           UNION ALL SELECT * FROM ({_STORED_DOCS_SQL}) WHERE imb NOT IN (SELECT imb FROM fresh))
SELECT * FROM merged WHERE {_LIVE.format(as_of=mail.DEFAULT_AS_OF)}"""

# DuckDB statement of the result of reconcile_counts at the default time.
RECONCILE_COUNTS_SQL = f"""
WITH src AS (SELECT imb, arg_max(statement_gen_date, mailpiece_id) FILTER (WHERE statement_gen_date IS NOT NULL) AS d
             FROM mailpieces WHERE imb IS NOT NULL GROUP BY imb),
s AS (SELECT count(*) AS n FROM src
      WHERE d IS NULL OR CAST(d AS DATE) + INTERVAL 90 DAY > TIMESTAMP '{mail.DEFAULT_AS_OF}'),
t AS (SELECT count(*) AS n FROM mail_documents WHERE {_LIVE.format(as_of=mail.DEFAULT_AS_OF)})
SELECT s.n AS source_count, t.n AS target_count, t.n - s.n AS difference FROM s, t"""

# DuckDB statement of the result of diff_documents_vs_source.
_COMPARED = sorted(c for c in mail.DOCUMENT_COLS if c != mail.KEY)
DIFF_DOCUMENTS_VS_SOURCE_SQL = f"""
WITH e AS ({documents_sql(_PIECES_MS_SQL, _SCANS_MS_SQL, True)}), a AS ({_STORED_DOCS_SQL}),
j AS (SELECT coalesce(e.imb, a.imb) AS imb, e.imb IS NULL AS only_a, a.imb IS NULL AS only_e,
        list_filter([{", ".join(f"CASE WHEN e.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in _COMPARED)}],
                    lambda x: x IS NOT NULL) AS diffs
      FROM e FULL OUTER JOIN a ON e.imb = a.imb)
SELECT imb, CASE WHEN only_e THEN 'missing' WHEN only_a THEN 'extra' ELSE 'changed' END AS change,
  CASE WHEN NOT only_e AND NOT only_a THEN diffs END AS changed_fields
FROM j WHERE only_e OR only_a OR len(diffs) > 0"""

# DuckDB statement of the result of document_changelog.
DOCUMENT_CHANGELOG_SQL = f"""
WITH d AS ({DENORMALIZE_MAILPIECES_SQL})
SELECT imb AS imb_key, to_json({{'imb': imb, 'mailpiece_id': mailpiece_id, 'cust_id': cust_id, 'name': name,
  'address': address, 'statement_gen_date': statement_gen_date, 'print_sla_date': print_sla_date,
  'delivery_sla_date': delivery_sla_date, 'scans': list_transform(scans, lambda x: json(x))}})::VARCHAR AS value FROM d"""


def _as_of(as_of):
    return ntz_literal(as_of if as_of is not None else mail.DEFAULT_AS_OF)


def denormalize_mailpieces(spark: SparkSession, root: str) -> DataFrame:
    """The flagship: one nested document per barcode with its scan history in arrival order.

    Parent fields are the latest non-NULL values by mailpiece_id; the address is
    nested; the three dates are epoch ms; ``scans`` holds each distinct scan as
    JSON text ordered by delivery_scan_id, or NULL when the piece has none.
    """
    parents = mail.pieces_in_log_form(mail.pieces(spark, root))
    children = mail.scans_in_log_form(mail.scans(spark, root))
    return mail.build_documents(parents, children)


def project_document(spark: SparkSession, root: str) -> DataFrame:
    """The flagship documents with ``imb_key`` first, for publication by key."""
    return with_key_column(denormalize_mailpieces(spark, root), mail.KEY)


def document_changelog_records(
    spark: SparkSession, root: str, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS
) -> list[DataFrame]:
    """Each document as a keyed JSON record: ``imb_key`` and the whole document as ``value``.

    Barcodes with about ``hot_key_rows`` scans or more come in a second table, whose records
    are put together from parts. Written on its own, it needn't share memory with the others.
    """
    parents = mail.pieces_in_log_form(mail.pieces(spark, root))
    children = mail.scans_in_log_form(mail.scans(spark, root))
    hot = find_hot_keys(children.where(F.col(mail.KEY).isNotNull()), [mail.KEY], hot_key_rows)
    long = []
    if hot is not None:
        hot_parents = parents.join(hot, mail.KEY, "left_semi")
        hot_children = children.join(hot_parents.select(mail.KEY).distinct(), mail.KEY, "left_semi")
        parents, children = (df.join(hot, mail.KEY, "left_anti") for df in (parents, children))
        heads = mail.build_documents(hot_parents, hot_children.limit(0), hot_keys=NO_HOT_KEYS).drop("scans")
        long = [to_changelog_in_parts(heads, mail.scan_history_parts(hot_children), mail.KEY, "scans", "part")]
    docs = mail.build_documents(parents, children, structured=True, hot_keys=NO_HOT_KEYS)
    return [to_changelog(docs, mail.KEY, mail.DOCUMENT_COLS), *long]


def document_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Publish the documents to a changelog folder keyed by imb, and return what was written."""
    folder = new_work_dir(spark, "changelog")
    for records in document_changelog_records(spark, root):
        write_changelog(records, folder, "imb_key")
    return spark.read.parquet(folder)


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    """Per piece, the status and time of its last scan by arrival (highest id)."""
    keys = mail.pieces(spark, root).select(mail.KEY).where(F.col(mail.KEY).isNotNull()).distinct()
    scans = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull())
    pair = F.struct(F.col(mail.SCAN_ID), F.col("delivery_status"), F.col("scan_datetime"))
    last = scans.groupBy(mail.KEY).agg(F.max(pair).alias("_last"))
    return keys.join(last, mail.KEY, "left").select(
        mail.KEY,
        F.col("_last.delivery_status").alias("latest_status"),
        to_epoch_millis(F.col("_last.scan_datetime")).alias("latest_scan_datetime"),
    )


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Pieces per final status (as stored), with pieces without scans as ``NO_SCANS``."""
    scanned = mail.scans(spark, root).select(mail.KEY).where(F.col(mail.KEY).isNotNull()).distinct()
    scanned = scanned.withColumn("_scanned", F.lit(True))
    status = F.when(F.col("_scanned"), F.col("latest_status")).otherwise("NO_SCANS")
    per_piece = latest_status(spark, root).join(scanned, mail.KEY, "left").select(status.alias("status"))
    counts = per_piece.groupBy("status").agg(F.count(F.lit(1)).alias("pieces"))
    total = counts.agg(F.sum("pieces")).scalar()
    return counts.select("status", "pieces", (F.col("pieces") / total).alias("share"))


def sample_documents(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of the documents.

    Inclusion is decided per document from a hash of its barcode and the seed,
    so it does not depend on partitioning, row order or any other field, and the
    same input, fraction and seed always give the same rows.
    """
    docs = denormalize_mailpieces(spark, root)
    u = (F.xxhash64(F.col(mail.KEY), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return docs.where(u < F.lit(fraction))


def stored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The target collection with each scan element given as its JSON text."""
    return mail.stored_scans_as_text(mail.documents_table(spark, root)).select(*mail.DOCUMENT_COLS)


def find_document_by_imb(spark: SparkSession, root: str, imb: str | None = None) -> DataFrame:
    """All target documents, or those whose imb equals ``imb`` exactly; no retention."""
    return find_documents(stored_documents(spark, root), imb=imb)


def document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each target document's store identity, built from the allow-list (imb)."""
    docs = mail.documents_table(spark, root)
    return business_key(docs, [mail.KEY], "doc_id").select("doc_id", mail.KEY)


def _collection(spark: SparkSession, root: str, target: str | None) -> DocumentStore:
    """The collection in ``target``, or in a new folder; it starts as the stored documents in ``root``."""
    store = target_store(spark, target or new_work_dir(spark, "documents"))
    if not store.commits():
        store.adopt(table_path(root, mail.DOCUMENTS))
    return store


def _as_text(store: DocumentStore) -> DataFrame:
    return mail.stored_scans_as_text(store.read()).select(*mail.DOCUMENT_COLS)


def expire_documents(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Rewrite the target without documents past their 90-day retention at ``as_of``."""
    store = _collection(spark, root, target)
    store.compact(keep=is_live("statement_gen_date", DEFAULT_TTL_DAYS, _as_of(as_of)))
    return _as_text(store)


def compact_document_collection(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Fold the document batches written since the last snapshot into a new one, retention applied.

    Of a barcode's documents the one of the highest batch wins whole, and of copies
    within a batch the last written. A lasting ``target`` notes the highest batch that
    it holds, so the next call reads only later ones and leaves newer documents alone.
    """
    store = _collection(spark, root, target)
    notes = store.notes()
    batches = incremental_scan(read_table(spark, root, mail.DOCUMENT_BATCHES), "batch_id", after=notes.get("folded_batch"))
    top = batches.agg(F.max("batch_id")).first()[0]
    batches = batches.where(F.col(mail.KEY).isNotNull() & (F.col("batch_id") <= F.lit(top)))
    order = F.struct("batch_id", "change_id")
    newest = batches.groupBy(mail.KEY).agg(F.max_by(F.struct(*mail.DOCUMENT_COLS), order).alias("d")).select("d.*")
    folder = new_work_dir(spark, "newest-documents")
    newest.write.parquet(folder)
    keep = is_live("statement_gen_date", DEFAULT_TTL_DAYS, _as_of(as_of))
    folded = notes if top is None else {**notes, "folded_batch": top}
    store.merge(spark.read.schema(newest.schema).parquet(folder), keep=keep, notes=lambda _: folded)
    return _as_text(store)


def rebuild_document_collection(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Rebuild the target from the landed tables alone, stored form, retention applied.

    The collection goes to a new folder and becomes current only once complete.
    """
    parents = mail.pieces_in_log_form(mail.pieces(spark, root))
    children = mail.scans_in_log_form(mail.scans(spark, root))
    docs = mail.to_stored_form(mail.build_documents(parents, children, structured=True))
    store = target_store(spark, target or new_work_dir(spark, "documents"))
    store.write_snapshot(docs.where(is_live("statement_gen_date", DEFAULT_TTL_DAYS, _as_of(as_of))))
    return _as_text(store)


def _rebuilt_from_all_sources(spark: SparkSession, root: str, only: DataFrame) -> DataFrame:
    """Documents over landed rows and usable log records, one row per id.

    The rows are cut to the barcodes in ``only`` after the per-id deduplication
    and before the aggregations, so rebuilding a few documents does not aggregate
    the whole history.
    """
    parents = mail.all_piece_sources(spark, root).join(only, mail.KEY, "left_semi")
    children = mail.all_scan_sources(spark, root).join(only, mail.KEY, "left_semi")
    # The landed scans dominate the counts, so hot barcodes are looked for there
    # and the logs are not parsed a second time for the pre-pass.
    landed = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull())
    hot = find_hot_keys(landed, [mail.KEY], DEFAULT_HOT_KEY_ROWS)
    if hot is None:
        hot = NO_HOT_KEYS
    return mail.to_stored_form(mail.build_documents(parents, children, structured=True, hot_keys=hot))


def upsert_documents(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Replace or add the documents of the pieces changed on the parent log.

    Each changed barcode gets a document rebuilt from the landed tables and the
    usable log records together; it replaces the stored one whole. Others stay.
    Only the changed documents are written; readers fold them over the target.
    """
    changed = (
        mail.usable_piece_records(spark, root)
        .select(mail.KEY)
        .where(F.col(mail.KEY).isNotNull())
        .distinct()
    )
    fresh = _rebuilt_from_all_sources(spark, root, only=changed)
    store = _collection(spark, root, target)
    store.upsert(fresh.select(*mail.DOCUMENT_COLS))
    return _as_text(store)


def sync_documents(spark: SparkSession, root: str, as_of=None, target: str | None = None) -> DataFrame:
    """Bring the target up to date from the landed tables and logs, then expire.

    The first sync of a target rebuilds the document of every barcode with a source
    parent. Later ones read only rows above the marks saved with the documents and
    rebuild only the barcodes these name. Stored documents of other barcodes stay
    (deletes are not carried). Unusable log records go to the target's quarantine.
    """
    target = target or new_work_dir(spark, "sync")
    store = _collection(spark, root, target)
    poll_sources(spark, root, target, _as_of(as_of))
    return _as_text(store)


def diff_documents_vs_source(spark: SparkSession, root: str) -> DataFrame:
    """Target documents against documents rebuilt from the landed tables: missing, extra, changed."""
    parents = mail.pieces_in_log_form(mail.pieces(spark, root))
    children = mail.scans_in_log_form(mail.scans(spark, root))
    # Scans are compared as the sub-documents that the store holds; their text takes several times the memory.
    expected = mail.to_stored_form(mail.build_documents(parents, children, structured=True))
    actual = mail.documents_table(spark, root)
    compare = [c for c in mail.DOCUMENT_COLS if c != mail.KEY]
    return diff_collections(expected, actual, mail.KEY, compare)


def reconcile_counts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Live pieces in the source against live documents in the target, both after retention."""
    when = _as_of(as_of)
    src = mail.pieces(spark, root).select(mail.KEY, mail.PIECE_ID, "statement_gen_date")
    latest = latest_by_key(src, mail.KEY, mail.PIECE_ID, ["statement_gen_date"])
    source = latest.where(is_live("statement_gen_date", DEFAULT_TTL_DAYS, when))
    target = mail.documents_table(spark, root).where(is_live("statement_gen_date", DEFAULT_TTL_DAYS, when))
    return count_pair(source, target)
