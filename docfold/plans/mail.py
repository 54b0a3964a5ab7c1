"""The mail-tracking application: schemas and the document builder.

A *mail piece* (parent, ``mailpieces``) is a statement sent to a customer; its
*delivery scans* (children, ``delivery_scans``) record where it has been. Both
are linked by the barcode ``imb``, which is also the business key of the piece's
document. The same rows also arrive on two JSON logs, ``mailpiece_records`` and
``scan_records``, with times as epoch milliseconds.

Everything below builds on the generic operators: the parents are compacted to
their latest values per barcode, the scans folded into an ordered history, and
the two joined into one nested document per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions import jsontext
from docfold.functions.time import epoch_millis_to_date, epoch_millis_to_timestamp, to_epoch_millis
from docfold.operators.aggregate import (
    DEFAULT_CHUNK_WIDTH,
    NO_HOT_KEYS,
    collect_children,
    latest_by_key,
    summarize_children,
)
from docfold.operators.denormalize import denormalize
from docfold.sources import jsonlog
from docfold.sources.tables import read_table

KEY = "imb"
PIECE_ID = "mailpiece_id"
SCAN_ID = "delivery_scan_id"

PIECES = "mailpieces"
SCANS = "delivery_scans"
PIECE_LOG = "mailpiece_records"
SCAN_LOG = "scan_records"
DOCUMENTS = "mail_documents"
DOCUMENT_BATCHES = "document_batches"

ADDRESS_COLS = ["address_line_1", "address_line_2", "city", "state", "zip_code"]
PIECE_DATES = ["statement_gen_date", "print_sla_date", "delivery_sla_date"]
PIECE_COLS = [PIECE_ID, "cust_id", "name", *ADDRESS_COLS, KEY, *PIECE_DATES]

SCAN_TIMES = ["scan_datetime", "return_start_date", "forward_start_date"]
SCAN_FLAGS = ["is_returned", "is_forwarded"]
SCAN_COLS = [
    SCAN_ID,
    KEY,
    "scan_datetime",
    "scan_zipcode",
    "delivery_status",
    "is_returned",
    "is_forwarded",
    "forwarded_address",
    "return_start_date",
    "forward_start_date",
]

# Fields of one element of a document's scan history, in order, with their JSON kinds.
SCAN_ELEMENT = [
    (SCAN_ID, jsontext.NUMBER),
    ("scan_datetime", jsontext.NUMBER),
    ("scan_zipcode", jsontext.STRING),
    ("delivery_status", jsontext.STRING),
    ("is_returned", jsontext.BOOLEAN),
    ("is_forwarded", jsontext.BOOLEAN),
    ("forwarded_address", jsontext.STRING),
    ("return_start_date", jsontext.NUMBER),
    ("forward_start_date", jsontext.NUMBER),
]

# Declared fields of the two logs: ids and times are numbers, the rest text.
PIECE_LOG_FIELDS = [
    (PIECE_ID, jsonlog.BIGINT),
    ("cust_id", jsonlog.BIGINT),
    ("name", jsonlog.STRING),
    ("address_line_1", jsonlog.STRING),
    ("address_line_2", jsonlog.STRING),
    ("city", jsonlog.STRING),
    ("state", jsonlog.STRING),
    ("zip_code", jsonlog.STRING),
    (KEY, jsonlog.STRING),
    ("statement_gen_date", jsonlog.BIGINT),
    ("print_sla_date", jsonlog.BIGINT),
    ("delivery_sla_date", jsonlog.BIGINT),
]
SCAN_LOG_FIELDS = [
    (SCAN_ID, jsonlog.BIGINT),
    (KEY, jsonlog.STRING),
    ("scan_datetime", jsonlog.BIGINT),
    ("scan_zipcode", jsonlog.STRING),
    ("delivery_status", jsonlog.STRING),
    ("is_returned", jsonlog.INT),
    ("is_forwarded", jsonlog.INT),
    ("forwarded_address", jsonlog.STRING),
    ("return_start_date", jsonlog.BIGINT),
    ("forward_start_date", jsonlog.BIGINT),
]

DOCUMENT_COLS = [KEY, PIECE_ID, "cust_id", "name", "address", *PIECE_DATES, "scans"]

# Default point in time for retention and overdue checks: the end of the landed
# tables, after which new rows only arrive on the logs.
DEFAULT_AS_OF = "2026-12-01 00:00:00"


# ---------------------------------------------------------------- reading


def pieces(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PIECES)


def scans(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCANS)


def piece_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PIECE_LOG)


def scan_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SCAN_LOG)


def documents_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, DOCUMENTS)


def usable_piece_records(spark: SparkSession, root: str, keep=("log_offset",)) -> DataFrame:
    return jsonlog.usable_records(piece_log(spark, root), PIECE_LOG_FIELDS, keep=keep)


def usable_scan_records(spark: SparkSession, root: str, keep=("log_offset",)) -> DataFrame:
    return jsonlog.usable_records(scan_log(spark, root), SCAN_LOG_FIELDS, keep=keep)


# ---------------------------------------------------------------- log form


def pieces_in_log_form(df: DataFrame) -> DataFrame:
    """Landed parent rows with their three times as epoch milliseconds."""
    return df.select(*[to_epoch_millis(c).alias(c) if c in PIECE_DATES else F.col(c) for c in PIECE_COLS])


def scans_in_log_form(df: DataFrame) -> DataFrame:
    """Landed scan rows with their three times as epoch milliseconds."""
    return df.select(*[to_epoch_millis(c).alias(c) if c in SCAN_TIMES else F.col(c) for c in SCAN_COLS])


def scans_from_log_form(df: DataFrame) -> DataFrame:
    """Scan rows in log form back to UTC wall-clock timestamps."""
    return df.select(*[epoch_millis_to_timestamp(c).alias(c) if c in SCAN_TIMES else F.col(c) for c in SCAN_COLS])


def scan_element_text(row: Column | None = None) -> Column:
    """One scan of log form as its canonical JSON text; flags are true only for 1.

    With ``row`` given, fields are read from that struct (a stored document's
    scan element, flags already boolean) instead of from columns.
    """
    if row is None:
        fields = [(n, k, F.col(n) == 1 if k == jsontext.BOOLEAN else F.col(n)) for n, k in SCAN_ELEMENT]
        fields = [(n, k, F.coalesce(v, F.lit(False)) if k == jsontext.BOOLEAN else v) for n, k, v in fields]
    else:
        fields = [(n, k, row.getField(n)) for n, k in SCAN_ELEMENT]
    return jsontext.json_object(fields)


# Struct form of one scan history element, as the target stores it.
SCAN_ELEMENT_DDL = (
    "delivery_scan_id bigint, scan_datetime bigint, scan_zipcode string, delivery_status string, "
    "is_returned boolean, is_forwarded boolean, forwarded_address string, return_start_date bigint, "
    "forward_start_date bigint"
)


def with_structured_scans(docs: DataFrame) -> DataFrame:
    """Documents with each scan's JSON text parsed back into a struct, keeping field order."""
    return docs.withColumn("scans", F.transform("scans", lambda t: F.from_json(t, SCAN_ELEMENT_DDL)))


def scan_element_struct() -> Column:
    """One scan of log form as a stored sub-document; flags are true only for 1."""
    fields = []
    for name, kind in SCAN_ELEMENT:
        value = F.coalesce(F.col(name) == 1, F.lit(False)) if kind == jsontext.BOOLEAN else F.col(name)
        fields.append(value.alias(name))
    return F.struct(*fields)


def stored_scans_as_text(docs: DataFrame) -> DataFrame:
    """A stored collection with each scan element given as its JSON text."""
    return docs.withColumn("scans", F.transform("scans", lambda x: scan_element_text(x)))


# ---------------------------------------------------------------- documents


def latest_pieces(parent_rows: DataFrame) -> DataFrame:
    """One row per barcode, column by column the latest non-NULL value by mailpiece_id."""
    cols = [c for c in PIECE_COLS if c != KEY]
    return latest_by_key(parent_rows.select(*PIECE_COLS), KEY, PIECE_ID, cols)


def scan_histories(scan_rows: DataFrame, structured: bool = False, hot_keys: DataFrame | None = None) -> DataFrame:
    """``imb, scans``: each barcode's distinct scans in arrival order.

    Elements are JSON texts, or with ``structured`` the stored sub-documents.
    The fold shuffles the compact sub-documents; the text, whose repeated key
    names would more than double the shuffled bytes, is written afterwards.
    ``hot_keys`` names the barcodes to fold in two steps when already known.
    """
    folded = collect_children(scan_rows, KEY, SCAN_ID, scan_element_struct(), "scans", hot_keys=hot_keys)
    if structured:
        return folded
    return folded.withColumn("scans", F.transform("scans", lambda x: scan_element_text(x)))


def scan_history_parts(scan_rows: DataFrame, width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """``imb, part, scans``: each barcode's history cut into ranges of ``width`` scan ids, in order of ``part``."""
    rows = scan_rows.where(F.col(SCAN_ID).isNotNull()).withColumn("part", F.floor(F.col(SCAN_ID) / F.lit(width)))
    # Dealt out by range, also where the rows already lie together by barcode.
    rows = rows.repartition(KEY, "part")
    return collect_children(rows, [KEY, "part"], SCAN_ID, scan_element_struct(), "scans", hot_keys=NO_HOT_KEYS)


def scan_summaries(scan_rows: DataFrame) -> DataFrame:
    """Per barcode: latest status and forwarding address, flag maxima, latest start times, history."""
    out = summarize_children(
        scan_rows,
        KEY,
        SCAN_ID,
        latest=["delivery_status"],
        latest_nonnull=["forwarded_address"],
        maxima=[*SCAN_FLAGS, "return_start_date", "forward_start_date"],
        element=scan_element_struct(),
        name="scans",
    ).withColumn("scans", F.transform("scans", lambda x: scan_element_text(x)))
    return out.select(
        KEY,
        "delivery_status",
        *[F.col(c).cast("int").alias(c) for c in SCAN_FLAGS],
        "forwarded_address",
        "return_start_date",
        "forward_start_date",
        "scans",
    )


def build_documents(
    parent_rows: DataFrame, scan_rows: DataFrame, structured: bool = False, hot_keys: DataFrame | None = None
) -> DataFrame:
    """One document per barcode of the parents, in log form (times as epoch ms).

    Both inputs are in log form. Parents are compacted before the join and scans
    folded before it, so the join is one row to one row on ``imb``. With
    ``structured`` the scan history holds sub-documents instead of JSON texts.
    """
    docs = denormalize(latest_pieces(parent_rows), scan_histories(scan_rows, structured, hot_keys), KEY, "scans")
    return docs.select(
        KEY,
        PIECE_ID,
        "cust_id",
        "name",
        F.struct(*[F.col(c) for c in ADDRESS_COLS]).alias("address"),
        *PIECE_DATES,
        "scans",
    )


def to_stored_form(docs: DataFrame) -> DataFrame:
    """Documents as the store keeps them: the three top-level times as UTC days."""
    return docs.withColumns({c: epoch_millis_to_date(c) for c in PIECE_DATES})


def first_log_copies(logged: DataFrame, landed_ids: DataFrame, id_col: str, cols) -> DataFrame:
    """Log records as extra source rows: those of ids not landed, one per id, lowest offset first.

    Rows with the same id are the same row, and a landed row stands for its
    republished copies. Only the narrow id column of the landed table is
    shuffled for the anti-join; the landed rows themselves are not regrouped.
    """
    fresh = logged.where(F.col(id_col).isNotNull()).join(landed_ids, id_col, "left_anti")
    others = [c for c in cols if c != id_col]
    first = fresh.groupBy(id_col).agg(F.min(F.struct(F.col("log_offset"), *[F.col(c) for c in others])).alias("_r"))
    return first.select(*[F.col(id_col) if c == id_col else F.col("_r").getField(c).alias(c) for c in cols])


def all_piece_sources(spark: SparkSession, root: str) -> DataFrame:
    """Landed parents and usable parent records of ids not landed, in log form."""
    landed = pieces(spark, root)
    logged = first_log_copies(
        usable_piece_records(spark, root), landed.select(PIECE_ID).distinct(), PIECE_ID, PIECE_COLS
    )
    return pieces_in_log_form(landed).unionByName(logged)


def all_scan_sources(spark: SparkSession, root: str) -> DataFrame:
    """Landed scans and usable scan records of ids not landed, in log form."""
    landed = scans(spark, root)
    logged = first_log_copies(usable_scan_records(spark, root), landed.select(SCAN_ID).distinct(), SCAN_ID, SCAN_COLS)
    return scans_in_log_form(landed).unionByName(logged)
