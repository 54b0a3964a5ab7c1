"""Clean and mix a text corpus: drop toxic texts, near-duplicates and benchmark leaks, hide personal data, mix sources.

Each stage takes ``(spark, docs, root)``, where ``root`` holds the tables
``labels`` and ``benchmark`` beside ``documents``, and returns a DataFrame. All
stages but the last keep the columns of ``docs``. ``run`` writes each stage's rows
to the shared work folder and gives them to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docfold.llm.decontaminate import drop_contaminated
from docfold.llm.links import stored
from docfold.llm.mixing import mix_sources, repeated_texts
from docfold.llm.pii import with_pseudonyms
from docfold.llm.simhash import drop_near_duplicates
from docfold.llm.toxicity import drop_toxic

SOURCE_WEIGHTS = [5, 2, 1]


def toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts that score as toxic go."""
    return drop_toxic(spark, docs, spark.read.parquet(f"{root}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One text of each group of near-duplicates stays."""
    return drop_near_duplicates(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts with a passage of a benchmark item go."""
    return drop_contaminated(spark, docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Personal data turns into pseudonyms."""
    return with_pseudonyms(spark, docs)


def mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, as often as it takes them; ``taken`` counts the words of each row."""
    return repeated_texts(mix_sources(spark, docs, SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("personal_data", personal_data),
    ("mixing", mixing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, root), name)
    return docs
