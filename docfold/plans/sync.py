"""Keeping one lasting document collection current, poll after poll.

A target folder holds the collection (``documents``) and, for each poll, the log
records it took (``taken``) and those it couldn't use (``quarantine``). How far the
sources have been read is noted in the commit that makes the new documents
visible. A poll that stops before its commit therefore leaves nothing behind that
counts, and the next one reads the same rows again.

A poll rebuilds only the documents of barcodes that its new rows name.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.time import ntz_literal
from docfold.operators.aggregate import DEFAULT_HOT_KEY_ROWS, NO_HOT_KEYS, find_hot_keys
from docfold.operators.retention import DEFAULT_TTL_DAYS, is_live
from docfold.plans import mail
from docfold.session import new_work_dir
from docfold.sinks.store import DocumentStore
from docfold.sources import jsonlog
from docfold.sources.tables import incremental_scan, read_table


@dataclass(frozen=True)
class _Source:
    """A landed table and the log that continues it."""

    table: str
    log: str
    fields: list
    id_col: str
    cols: list


_SOURCES = [
    _Source(mail.PIECES, mail.PIECE_LOG, mail.PIECE_LOG_FIELDS, mail.PIECE_ID, mail.PIECE_COLS),
    _Source(mail.SCANS, mail.SCAN_LOG, mail.SCAN_LOG_FIELDS, mail.SCAN_ID, mail.SCAN_COLS),
]


def target_store(spark: SparkSession, target: str) -> DocumentStore:
    """The document collection in a target folder."""
    return DocumentStore(spark, f"{target}/documents", mail.KEY)


def quarantined_records(spark: SparkSession, target: str) -> DataFrame:
    """``topic, log_offset, record_value`` of all log records that the target's polls couldn't use."""
    polls = target_store(spark, target).notes().get("polls", [])
    schema = "topic string, log_offset bigint, record_value string"
    if not polls:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{target}/quarantine/{p}/{s.log}" for p in polls for s in _SOURCES])


def _stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new folder and read back, so that its uses don't compute it again."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _taken(spark: SparkSession, target: str, source: _Source, polls: list[str]) -> DataFrame:
    """The first usable log record of each id that these polls took."""
    types = dict(source.fields)
    schema = ", ".join(f"{c} {types[c]}" for c in source.cols)
    if not polls:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{target}/taken/{p}/{source.log}" for p in polls])


def _not_landed(rows: DataFrame, landed: DataFrame, id_col: str, top: int | None) -> DataFrame:
    """``rows`` whose id isn't in the landed table, whose highest id is ``top``.

    Higher ids need no lookup. The others are looked up in their own id range
    only, which the table's statistics narrow down.
    """
    lowest = None if top is None else rows.agg(F.min(id_col)).first()[0]
    if lowest is None or lowest > top:
        return rows
    near = landed.where(F.col(id_col) >= lowest).select(id_col)
    older = rows.where(F.col(id_col) <= top).join(near, id_col, "left_anti").select(*rows.columns)
    return rows.where(F.col(id_col) > top).unionByName(older)


def _take(
    spark: SparkSession, root: str, target: str, source: _Source, notes: dict, poll: str, before: datetime | None
) -> int | None:
    """Write a log's new records to the poll's folders; returns the offset that the log is read up to."""
    log = incremental_scan(read_table(spark, root, source.log), "log_offset", after=notes.get(source.log))
    if before is not None:
        log = log.where(F.col("published_at") < ntz_literal(before))
    until = log.agg(F.max("log_offset")).first()[0]
    if until is None:
        log = log.limit(0)
    else:  # The upper bound keeps records out that arrive during the poll.
        log = log.where(F.col("log_offset") <= until)
    parsed = jsonlog.parse_records(log, source.fields, keep=("log_offset", "record_value"))
    text = F.when(~F.col(jsonlog.USABLE), F.col("record_value"))
    parsed = _stored(parsed.withColumn("record_value", text), new_work_dir(spark, "parsed"))
    bad = parsed.where(~F.col(jsonlog.USABLE))
    bad.select(F.lit(source.log).alias("topic"), "log_offset", "record_value").write.parquet(
        f"{target}/quarantine/{poll}/{source.log}"
    )
    known = _taken(spark, target, source, notes.get("polls", [])).select(source.id_col)
    usable = parsed.where(jsonlog.USABLE)
    mail.first_log_copies(usable, known, source.id_col, source.cols).write.parquet(f"{target}/taken/{poll}/{source.log}")
    return notes.get(source.log) if until is None else until


def _changed_keys(
    spark: SparkSession, target: str, source: _Source, landed: DataFrame, notes: dict, top: int | None, poll: str
) -> DataFrame:
    """The barcodes that a source's new rows name."""
    keys = _not_landed(_taken(spark, target, source, [poll]), landed, source.id_col, top).select(mail.KEY)
    if top == notes.get(source.table):
        return keys
    arrived = incremental_scan(landed, source.id_col, after=notes.get(source.table))
    # A row that lands after its log record replaces it, maybe under another barcode.
    earlier = _taken(spark, target, source, notes.get("polls", []))
    replaced = earlier.join(arrived.select(source.id_col), source.id_col, "left_semi")
    return keys.unionByName(arrived.select(mail.KEY)).unionByName(replaced.select(mail.KEY))


def _rebuilt(spark: SparkSession, root: str, target: str, notes: dict, marks: dict, poll: str) -> DataFrame:
    """The documents that the poll's rows change, in stored form; all documents for a target without notes."""
    rows, changed = {}, []
    for source in _SOURCES:
        landed, top = read_table(spark, root, source.table), marks[source.table]
        taken = _taken(spark, target, source, [*notes.get("polls", []), poll])
        in_log_form = mail.pieces_in_log_form if source.table == mail.PIECES else mail.scans_in_log_form
        rows[source.table] = in_log_form(landed).unionByName(_not_landed(taken, landed, source.id_col, top))
        if notes:
            changed.append(_changed_keys(spark, target, source, landed, notes, top, poll))
    parents, children = rows[mail.PIECES], rows[mail.SCANS].where(F.col(mail.KEY).isNotNull())
    if notes:
        keys = reduce(DataFrame.unionByName, changed).where(F.col(mail.KEY).isNotNull()).distinct()
        keys = _stored(keys, new_work_dir(spark, "changed"))
        parents = parents.join(keys, mail.KEY, "left_semi")
        children = children.join(keys, mail.KEY, "left_semi")
    hot = find_hot_keys(children, [mail.KEY], DEFAULT_HOT_KEY_ROWS)
    docs = mail.build_documents(parents, children, structured=True, hot_keys=NO_HOT_KEYS if hot is None else hot)
    return _stored(mail.to_stored_form(docs).select(*mail.DOCUMENT_COLS), new_work_dir(spark, "rebuilt"))


def poll_sources(spark: SparkSession, root: str, target: str, as_of, before: datetime | None = None) -> dict:
    """Take the sources' new rows, rebuild the documents they change and drop expired ones.

    New are landed rows and log records above the marks noted in the target; with
    ``before``, only records published before that time. A target that no poll
    has noted anything in gets the documents of all source rows. Where no row is
    new and no document expired, the collection isn't written. Returns the poll's
    counts ``inserted``, ``replaced``, ``expired`` and ``live``, which are also
    added to the target's noted ``history``.
    """
    store = target_store(spark, target)
    noted, poll = store.notes(), uuid.uuid4().hex
    # Other jobs note their progress there as well.
    notes = noted if "polls" in noted else {}
    marks = {}
    for source in _SOURCES:
        marks[source.table] = read_table(spark, root, source.table).agg(F.max(source.id_col)).first()[0]
        marks[source.log] = _take(spark, root, target, source, notes, poll, before)
    moved = not notes or any(notes.get(name) != mark for name, mark in marks.items())
    docs = _rebuilt(spark, root, target, notes, marks, poll) if moved else None

    live = is_live("statement_gen_date", DEFAULT_TTL_DAYS, as_of)
    current = store.read()
    had = expired = written = replaced = 0
    if current is not None:
        had, expired = current.agg(F.count(F.lit(1)), F.count_if(~live)).first()
    if docs is not None:
        written = docs.count()
        replaced = 0 if current is None else current.join(docs.select(mail.KEY), mail.KEY, "left_semi").count()
    counts = {"inserted": written - replaced, "replaced": replaced, "expired": 0, "live": had}

    def progress() -> dict:
        polls = [*notes.get("polls", []), poll] if moved else notes["polls"]
        return {**noted, **marks, "polls": polls, "history": [*notes.get("history", []), counts]}

    def finished(snapshot: DataFrame) -> dict:
        counts["live"] = snapshot.count()
        counts["expired"] = had + counts["inserted"] - counts["live"]
        return progress()

    if written or current is None:
        store.merge(docs, keep=live, notes=finished)
    elif expired:
        store.write_snapshot(current.where(live), finished)
    elif moved or before is not None:
        store.note(progress())
    return counts


def run_sync_cycles(
    spark: SparkSession, root: str, start=mail.DEFAULT_AS_OF, cycle_days: int = 7, target: str | None = None
) -> DataFrame:
    """Build a collection from the landed tables, then poll the logs cycle by cycle until they are used up.

    Cycle k takes the records published before its end, ``start`` plus k times
    ``cycle_days``, and applies retention as of then. Returns one row per cycle with
    what it inserted, replaced and expired. A ``target`` that an earlier call left,
    finished or stopped, goes on after its last complete cycle.
    """
    target = target or new_work_dir(spark, "sync-cycles")
    begin = datetime.fromisoformat(str(start))
    store = target_store(spark, target)
    if "polls" not in store.notes():
        docs = mail.build_documents(
            mail.pieces_in_log_form(mail.pieces(spark, root)),
            mail.scans_in_log_form(mail.scans(spark, root)),
            structured=True,
        )
        docs = mail.to_stored_form(docs).select(*mail.DOCUMENT_COLS)
        tops = {s.table: read_table(spark, root, s.table).agg(F.max(s.id_col)).first()[0] for s in _SOURCES}
        store.write_snapshot(docs.where(is_live("statement_gen_date", DEFAULT_TTL_DAYS, begin)), lambda _: {**store.notes(), **tops, "polls": []})
    published = [read_table(spark, root, s.log).agg(F.max("published_at")).first()[0] for s in _SOURCES]
    last = max((p for p in published if p is not None), default=None)
    done = len(store.notes().get("history", []))
    # The first cycle also takes what was published before it.
    while last is not None and (not done or last >= begin + timedelta(days=cycle_days * done)):
        done += 1
        end = begin + timedelta(days=cycle_days * done)
        poll_sources(spark, root, target, as_of=end, before=end)
    out = [
        (k, begin + timedelta(days=cycle_days * k), c["inserted"], c["replaced"], c["expired"], c["live"])
        for k, c in enumerate(store.notes().get("history", []), 1)
    ]
    schema = "cycle int, cycle_end timestamp_ntz, inserted bigint, replaced bigint, expired bigint, live bigint"
    return spark.createDataFrame(out, schema)
