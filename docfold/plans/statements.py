"""The next statement run: new mail pieces with barcodes that no piece has used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.postal import barcode_fields, barcode_is_valid, compose_barcode, padded_zip
from docfold.functions.time import ntz_literal, shift_time
from docfold.operators.ids import assign_ids, unused_numbers
from docfold.plans import mail
from docfold.session import new_work_dir

DEFAULT_RUN_DATE = "2027-01-01 00:00:00"
PRINT_DAYS, DELIVERY_DAYS = 2, 7
HIGHEST_SERIAL = 999_999_999
# The barcode fields of a customer whose last piece has no valid barcode.
DEFAULT_FIELDS = {"barcode_id": "00", "service_type": "700", "mailer_id": "123456"}


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def prepare_statement_run(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE, out: str | None = None) -> DataFrame:
    """One new piece for each customer, written to ``out`` in the form of the parent table.

    Name and address come from the customer's newest piece. Ids follow the highest one of the
    landed rows and the log, in order of the customers. The barcode keeps the mailer's fields and
    takes its lowest serial that no known barcode has, stored documents included. A mailer
    without free serials is an error.
    """
    sources = _stored(mail.all_piece_sources(spark, root), "piece-sources")
    kept = ["name", *mail.ADDRESS_COLS, mail.KEY]
    newest = F.max_by(F.struct(*kept), mail.PIECE_ID).alias("p")
    pieces = mail.latest_pieces(sources).where("cust_id IS NOT NULL").groupBy("cust_id").agg(newest).select("cust_id", "p.*")
    fields = barcode_fields(mail.KEY)
    pieces = pieces.withColumns({f: F.coalesce(fields[f], F.lit(v)) for f, v in DEFAULT_FIELDS.items()})

    known = sources.select(mail.KEY).unionByName(mail.documents_table(spark, root).select(mail.KEY))
    known = known.where(barcode_is_valid(mail.KEY)).select(fields["mailer_id"].alias("mailer_id"), fields["serial"].alias("used"))
    pieces = unused_numbers(_stored(pieces, "customers"), known, "mailer_id", "cust_id", "used", "serial")
    pieces = _stored(pieces, "serials")

    top = sources.agg(F.max(mail.PIECE_ID)).first()[0] or 0
    run = ntz_literal(run_date)
    serial = F.when(F.col("serial") <= HIGHEST_SERIAL, F.col("serial")).otherwise(
        F.raise_error(F.concat(F.lit("no free serial for mailer "), "mailer_id"))
    )
    routing = F.rpad(F.coalesce(padded_zip("zip_code"), F.lit("")), 11, "0")
    new = assign_ids(pieces, "cust_id", mail.PIECE_ID, start=int(top) + 1).select(
        mail.PIECE_ID,
        "cust_id",
        "name",
        *mail.ADDRESS_COLS,
        compose_barcode("barcode_id", "service_type", "mailer_id", serial, routing).alias(mail.KEY),
        run.alias("statement_gen_date"),
        shift_time(run, "DAY", PRINT_DAYS).alias("print_sla_date"),
        shift_time(run, "DAY", DELIVERY_DAYS).alias("delivery_sla_date"),
    )
    out = out or new_work_dir(spark, "statement-run")
    new.write.parquet(out)
    return spark.read.schema(new.schema).parquet(out)
