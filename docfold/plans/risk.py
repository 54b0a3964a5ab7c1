"""SLA-miss risk: a model learned from finished pieces, applied to open ones.

Every piece is described by what its scans showed in the first hours after the
statement date, the same window for finished and open pieces, so the model
never sees the outcome in its inputs. Finished pieces (those with a final
delivery, return or forward scan) are labelled by whether a DELIVERED scan came
by the delivery SLA date. A logistic regression is fitted with Spark MLlib
(distributed, so it scales with the number of pieces) and scores the pieces
that have no final scan yet.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docfold.functions.text import FINAL_DELIVERY_STATUSES, normalize_status
from docfold.functions.time import hours_between, ntz_literal, shift_time
from docfold.operators.aggregate import DEFAULT_HOT_KEY_ROWS, find_hot_keys, latest_by_key
from docfold.plans import mail
from docfold.session import new_work_dir

# Hours after the statement date whose scans describe a piece.
DEFAULT_WINDOW_HOURS = 72

# Hours from statement to delivery date that a piece without one of them is taken to have.
USUAL_SLA_HOURS = 168.0

# Normalised statuses that point at trouble in the network.
TROUBLE_STATUSES = ("MISSENT", "HELD_AT_FACILITY", "UNDELIVERABLE")

FEATURES = [
    "early_scans",
    "hours_to_first_scan",
    "early_returned",
    "early_forwarded",
    "early_trouble",
    "early_out_for_delivery",
    "sla_hours",
]


def piece_features(spark: SparkSession, root: str, window_hours: int = DEFAULT_WINDOW_HOURS) -> DataFrame:
    """Per piece: early-window scan features, its SLA, whether it finished and whether it missed."""
    p = latest_by_key(
        mail.pieces(spark, root).select(mail.KEY, mail.PIECE_ID, "statement_gen_date", "delivery_sla_date"),
        mail.KEY,
        mail.PIECE_ID,
        [mail.PIECE_ID, "statement_gen_date", "delivery_sla_date"],
    )
    s = mail.scans(spark, root).where(F.col(mail.KEY).isNotNull()).dropDuplicates([mail.KEY, mail.SCAN_ID])
    s = s.select(
        mail.KEY,
        "scan_datetime",
        normalize_status("delivery_status").alias("status"),
        (F.col("is_returned") == 1).alias("returned"),
        (F.col("is_forwarded") == 1).alias("forwarded"),
    )
    dates = p.select(mail.KEY, "statement_gen_date", "delivery_sla_date")
    # Scans of hot barcodes stay where they are and are counted there: the list of such barcodes is bounded.
    hot = find_hot_keys(mail.scans(spark, root).where(F.col(mail.KEY).isNotNull()), [mail.KEY], DEFAULT_HOT_KEY_ROWS)
    if hot is None:
        j = s.join(dates, mail.KEY)
    else:
        j = s.join(hot, mail.KEY, "left_anti").join(dates, mail.KEY)
        j = j.unionByName(s.join(F.broadcast(dates.join(hot, mail.KEY, "left_semi")), mail.KEY))
    early = F.col("scan_datetime") <= shift_time("statement_gen_date", "HOUR", window_hours)
    per_piece = j.groupBy(mail.KEY).agg(
        F.count_if(early).alias("early_scans"),
        F.min(F.when(early, F.col("scan_datetime"))).alias("_first_early"),
        F.count_if(early & F.coalesce(F.col("returned"), F.lit(False))).alias("early_returned"),
        F.count_if(early & F.coalesce(F.col("forwarded"), F.lit(False))).alias("early_forwarded"),
        F.count_if(early & F.col("status").isin(*TROUBLE_STATUSES)).alias("early_trouble"),
        F.count_if(early & (F.col("status") == "OUT_FOR_DELIVERY")).alias("early_out_for_delivery"),
        F.count_if(F.col("status").isin(*FINAL_DELIVERY_STATUSES)).alias("_final_scans"),
        F.count_if((F.col("status") == "DELIVERED") & (F.col("scan_datetime") <= F.col("delivery_sla_date"))).alias(
            "_on_time_scans"
        ),
    )
    out = p.join(per_piece, mail.KEY, "left").fillna(
        0, subset=["early_scans", "early_returned", "early_forwarded", "early_trouble", "early_out_for_delivery",
                   "_final_scans", "_on_time_scans"]
    )
    first = hours_between("statement_gen_date", "_first_early")
    return out.select(
        mail.KEY,
        mail.PIECE_ID,
        "delivery_sla_date",
        *[F.col(c).cast("double").alias(c) for c in FEATURES[:1]],
        F.coalesce(first, F.lit(float(window_hours))).alias("hours_to_first_scan"),
        *[F.col(c).cast("double").alias(c) for c in FEATURES[2:6]],
        F.coalesce(hours_between("statement_gen_date", "delivery_sla_date"), F.lit(USUAL_SLA_HOURS)).alias("sla_hours"),
        (F.col("statement_gen_date").isNotNull() & F.col("delivery_sla_date").isNotNull()).alias("dated"),
        (F.col("_final_scans") > 0).alias("finished"),
        (F.col("_on_time_scans") == 0).cast("double").alias("missed"),
    )


def risk_model() -> Pipeline:
    """Feature vector, scaling and a regularised logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="missed", regParam=0.01, maxIter=50),
        ]
    )


def sla_miss_risk(
    spark: SparkSession, root: str, window_hours: int = DEFAULT_WINDOW_HOURS, as_of=mail.DEFAULT_AS_OF
) -> DataFrame:
    """Each open piece with its probability of missing the delivery SLA; 1 if that date is past at ``as_of``.

    Pieces that lack the statement or SLA date are scored as well, but not learned from.
    """
    features = piece_features(spark, root, window_hours)
    # Scaling, fitting and scoring each read the features, so they are computed once and kept.
    folder = new_work_dir(spark, "piece-features")
    features.write.parquet(folder)
    features = spark.read.schema(features.schema).parquet(folder)
    model = risk_model().fit(features.where(F.col("finished") & F.col("dated")))
    scored = model.transform(features.where(~F.col("finished")))
    risk = vector_to_array("probability")[1]
    return scored.select(
        mail.KEY,
        mail.PIECE_ID,
        "delivery_sla_date",
        *FEATURES,
        F.when(F.col("delivery_sla_date") < ntz_literal(as_of), 1.0).otherwise(risk).alias("risk"),
    )
