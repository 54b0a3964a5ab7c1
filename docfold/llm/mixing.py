"""Mix sources to target weights within a token budget.

Every source gets a target: its weight's share of the budget, but no more than a
number of times its own size. What a capped source can't use goes to the others,
by weight. A source first gives complete epochs. For the fraction that remains,
its documents are put in a weighted random order (Efraimidis and Spirakis:
exponential keys divided by the document's quality), and taken until the target
is full; the last one is cut there.

A source may hold a third of all rows, so it is never sorted as a whole. Its keys
fall into ranges, the ranges' sums show in which one the target fills up, and only
that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docfold.llm.links import stored

KEY_RANGES = 4096
# The plan has one row for each source. Up to this many it is sent to all tasks; more are joined by a shuffle.
SENT_SOURCES = 50_000
SEED = 42
WORD_END = "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"


def word_count(text: str | Column) -> Column:
    """Words between blanks and \\t to \\r; 0 for a null text."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def prose_quality(text: str | Column, size: Column) -> Column:
    """A weight up to 1: texts whose mean word length is far from that of prose (6 with its blank) count less."""
    text = F.col(text) if isinstance(text, str) else text
    mean = F.greatest(F.length(text), F.lit(1)) / F.greatest(size, F.lit(1))
    return F.coalesce(1 / (1 + F.abs(F.log(mean / 6))), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: list[float], total_share: float, most_epochs: float) -> DataFrame:
    """``sizes(source, source_size)`` with a double ``target``.

    Sources in code point order, null last, take ``weights`` in turn. The targets
    add up to ``total_share`` times all sizes, unless ``most_epochs`` forbids it.
    One row for each source.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    rows = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(most_epochs)))
    # Capped sources have the lowest caps by weight. Level: what a weight of 1 gets if all before are capped.
    by_cap = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    every = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    level = (
        F.sum("source_size").over(every) * F.lit(float(total_share)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ) / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    rows = rows.withColumn("level", level).withColumn("free", F.col("level") <= F.col("most") / F.col("weight"))
    final = F.min(F.when(F.col("free"), F.struct(F.col("most") / F.col("weight"), "level"))).over(every)["level"]
    return rows.select(
        "source", "source_size", F.coalesce(F.least("most", final * F.col("weight")), F.col("most")).alias("target")
    )


def _keyed(docs: DataFrame, id_col: str, text: str, source: str, quality: Column | None) -> DataFrame:
    """``docs`` with __size and __key; a key lies from 0 to 1, and lower keys come first."""
    docs = docs.withColumn("__size", word_count(text))
    weight = prose_quality(text, F.col("__size")) if quality is None else F.greatest(quality, F.lit(1e-6))
    chance = (F.pmod(F.xxhash64(F.lit(SEED), id_col, source, "__size"), F.lit(1 << 52)) + 1) / float(1 << 52)
    return docs.withColumn("__key", 1 - F.exp(F.log(chance) / weight))


def mixing_plan(
    spark: SparkSession, keyed: DataFrame, weights: list[float], total_share: float, most_epochs: float
) -> DataFrame:
    """One row for each source of ``keyed(source, size, key)``.

    Columns: source, source_size, target, epochs, cut_key and cut_share. After the
    complete epochs come the documents below ``cut_key``, and ``cut_share`` of those at it.
    """
    ranged = keyed.withColumn("range", F.least(F.floor(F.col("key") * KEY_RANGES), F.lit(KEY_RANGES - 1)))
    sums = stored(spark, ranged.groupBy("source", "range").agg(F.sum("size").alias("size")), "mixing")
    plan = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, total_share, most_epochs)
    # Rounded before it is split: a target just below a whole epoch is that epoch, without a rest.
    words = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(words / F.col("source_size"))).otherwise(0)
    plan = plan.withColumn("epochs", epochs).withColumn("rest", words - F.col("epochs") * F.col("source_size"))
    plan = stored(spark, plan, "mixing")

    upto = Window.partitionBy("source").orderBy("range")
    sums = sums.withColumn("before", F.sum("size").over(upto) - F.col("size"))
    full = _same_source(sums, plan.select("source", "rest")).where("before <= rest and rest < before + size")
    inner = ranged.groupBy("source", "range", "key").agg(F.sum("size").alias("tied"))
    inner = _same_source(inner, full.select("source", "before", "rest", F.col("range").alias("full_range")))
    inner = inner.where("range = full_range")
    within = Window.partitionBy("source").orderBy("key")
    inner = inner.withColumn("start", F.col("before") + F.sum("tied").over(within) - F.col("tied"))
    cut = inner.where("start <= rest and rest < start + tied").select(
        "source", F.col("key").alias("cut_key"), ((F.col("rest") - F.col("start")) / F.col("tied")).alias("cut_share")
    )
    plan = stored(spark, _same_source(plan.drop("rest"), cut, "left"), "mixing")
    return F.broadcast(plan) if plan.count() <= SENT_SOURCES else plan


def _same_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on source, where null is a source as well."""
    right = right.withColumnRenamed("source", "__source")
    return left.join(right, left["source"].eqNullSafe(right["__source"]), how).drop("__source")


def _taken(size: Column, key: Column) -> Column:
    part = F.when(key < F.col("cut_key"), size).when(key == F.col("cut_key"), F.round(size * F.col("cut_share"))).otherwise(0)
    return (F.col("epochs") * size + F.coalesce(part, F.lit(0))).cast("long")


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    weights: list[float],
    total_share: float = 1.5,
    most_epochs: float = 2.0,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    quality: Column | None = None,
) -> DataFrame:
    """``docs`` with size, source_size, target and taken: the words that the mix takes, repeats counted.

    Sizes are in words. A null source is a source of its own, and null or empty
    texts have size 0 and give nothing. Columns of these names are replaced. The
    order depends on id, source and size only, so reruns agree; repeated rows share
    their place in it. ``quality`` weighs a document's chance in the fraction.
    """
    names = ("size", "source_size", "target", "taken")
    docs = _keyed(docs.drop(*(n for n in names if n not in (id_col, text, source))), id_col, text, source, quality)
    keyed = docs.select(F.col(source).alias("source"), F.col("__size").alias("size"), F.col("__key").alias("key"))
    plan = mixing_plan(spark, stored(spark, keyed, "mixing"), weights, total_share, most_epochs)
    plan = plan.withColumnRenamed("source", "__source")
    mixed = docs.join(plan, docs[source].eqNullSafe(plan["__source"]), "left")
    return (
        mixed.withColumn("taken", _taken(F.col("__size"), F.col("__key")))
        .withColumnRenamed("__size", "size")
        .drop("__source", "__key", "epochs", "cut_key", "cut_share")
    )


def repeated_texts(mixed: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``mix_sources`` as often as the mix takes them, so that the texts have the target weights.

    The last row of a document that is taken in part has only its first words.
    ``taken`` becomes the number of words in the row.
    """
    rows = mixed.where("taken > 0").withColumn("__row", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    rows = rows.withColumn("taken", F.least("size", F.col("taken") - (F.col("__row") - 1) * F.col("size"))).drop("__row")
    # Cut behind each word, a text's first n parts are its first n words with the blanks before them.
    first_words = F.array_join(F.slice(F.split(F.col(text), WORD_END), 1, F.col("taken").cast("int")), "")
    return rows.withColumn(text, F.when(F.col("taken") < F.col("size"), first_words).otherwise(F.col(text)))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of 1.5 times the corpus takes, with sources weighted 5, 2 and 1 in turn."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    narrow = _keyed(docs, "doc_id", "text", "source", None).select(
        "doc_id", "source", F.col("__size").alias("size"), F.col("__key").alias("key")
    )
    narrow = stored(spark, narrow, "mixing")
    plan = mixing_plan(spark, narrow.select("source", "size", "key"), [5, 2, 1], 1.5, 2.0)
    mixed = _same_source(narrow, plan, "left")
    return mixed.select("doc_id", "size", "source_size", "target", _taken(F.col("size"), F.col("key")).alias("taken"))
