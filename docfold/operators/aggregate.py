"""Per-key compaction and child folding.

The compactions group on a business key only: one hash exchange on that key,
with Spark's partial (map-side) aggregation shrinking each key to one row per
map task before the shuffle.

"Latest" always means "highest value of an explicit order column", normally the
source id, never the order rows happen to have in a DataFrame. Values are picked
with ``max(struct(order, value))``: ties between copies of one id resolve to the
same value on every run and in every micro-batch split.

Child histories can be very uneven: one reused barcode may own a large share of
all child rows. ``collect_children`` and ``summarize_children`` therefore first
count rows per key on a small sample and fold the few *hot* keys in two steps: the first groups by key *and* a range of the order column, so a hot key's
rows are deduplicated and sorted by many tasks; the second only concatenates the
sorted chunks. All other keys fold in a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docfold.functions.columns import as_col, as_list

# Width of the order-column ranges that split a hot key's children in the first step.
DEFAULT_CHUNK_WIDTH = 1 << 16

# A key with at least this many child rows is folded in two steps.
DEFAULT_HOT_KEY_ROWS = 100_000

# Where very many keys are large, only those with more than this part of all rows are
# split: at most this many keys can be, so their list is always small.
MAX_LISTED_HOT_KEYS = 10_000

# Expected sampled rows of a key at the hot threshold when hot keys are looked for.
HOT_KEY_SAMPLE_ROWS = 1_000

# Pass as ``hot_keys`` when it is known that no key is hot.
NO_HOT_KEYS = ()

_O = "_order"
_R = "_rank"
_E = "_element"
_CHUNK = "_chunk"
_ITEMS = "_items"


def _keys_present(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL key: a keyed table has no NULL group."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df


def latest_value(value, order, ignore_nulls: bool = True) -> Column:
    """Aggregate: the value on the row with the highest ``order``.

    With ``ignore_nulls`` the rows where the value is NULL are skipped, so a
    later NULL never clears an earlier value; the result is NULL only when every
    row is NULL. Rows without an order value never win.
    """
    v, o = as_col(value), as_col(order)
    keep = o.isNotNull() & v.isNotNull() if ignore_nulls else o.isNotNull()
    return F.max(F.when(keep, F.struct(o.alias("o"), v.alias("v")))).getField("v")


def latest_by_key(
    df: DataFrame,
    keys,
    order_col: str,
    cols: Sequence[str] | None = None,
    ignore_nulls: bool = True,
) -> DataFrame:
    """Compact rows to one per key, column by column, by the highest ``order_col``.

    ``order_col`` itself becomes its highest value. Rows with a NULL key are
    dropped.
    """
    keys = as_list(keys)
    cols = list(cols) if cols is not None else [c for c in df.columns if c not in keys]
    aggs = []
    for c in cols:
        if c == order_col:
            aggs.append(F.max(order_col).alias(c))
        else:
            aggs.append(latest_value(c, order_col, ignore_nulls).alias(c))
    return _keys_present(df, keys).groupBy(*keys).agg(*aggs)


def max_by_key(df: DataFrame, keys, cols: Sequence[str]) -> DataFrame:
    """Per key, the maximum of each column, ignoring NULLs (NULL only if all are)."""
    keys = as_list(keys)
    return _keys_present(df, keys).groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def first_per_order(items: Column, order_field: str = _O) -> Column:
    """From items sorted by (order, element), keep the first item of each order value.

    Each item is paired with its neighbour through ``zip_with`` on the reversed
    array, so the work is linear and no lambda reads the outer array (which
    would re-evaluate it once per element).
    """
    rev = F.reverse(items)
    tagged = F.zip_with(
        rev,
        F.slice(rev, 2, F.greatest(F.size(rev), F.lit(1))),
        lambda cur, nxt: F.when(nxt.isNull() | (nxt.getField(order_field) != cur.getField(order_field)), cur),
    )
    return F.reverse(F.filter(tagged, lambda x: x.isNotNull()))


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int,
    max_listed: int = MAX_LISTED_HOT_KEYS,
    seed: int = 17,
) -> DataFrame | None:
    """Keys with about ``min_rows`` rows or more, or None when there are none.

    Keys are counted on a Bernoulli sample sized so that a key at the threshold
    is expected about ``HOT_KEY_SAMPLE_ROWS`` times, and one at half of that
    is already reported, so the pre-pass shuffles a small fraction of the key
    column. If more than ``max_listed`` keys are that large, those with at least
    one in ``max_listed`` of all sampled rows are returned: no more keys than that
    can be, and the others fit in an ordinary partition. The result is a small
    table marked for broadcast.
    """
    fraction = min(1.0, HOT_KEY_SAMPLE_ROWS / min_rows)
    sampled = df if fraction >= 1.0 else df.sample(fraction=fraction, seed=seed)
    counts = sampled.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    cut = min_rows if fraction >= 1.0 else max(1.0, 0.5 * min_rows * fraction)
    hot = counts.where(F.col("_rows") >= cut).select(*keys)
    listed = hot.limit(max_listed + 1).collect()
    if not listed:
        return None
    if len(listed) > max_listed:
        share = sampled.count() / max_listed
        listed = counts.where(F.col("_rows") >= share).select(*keys).collect()
        if not listed:
            return None
    return F.broadcast(df.sparkSession.createDataFrame(listed, hot.schema))


def split_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_rows: int,
    max_listed: int = MAX_LISTED_HOT_KEYS,
    hot: DataFrame | None = None,
):
    """(rows of ordinary keys, rows of hot keys or None).

    ``hot`` lists the hot keys when they are known already (for example from a
    larger input that dominates the counts), or is ``NO_HOT_KEYS``; otherwise
    ``find_hot_keys`` looks for them in ``df``. The choice only routes rows:
    every row is folded, and both routes give the same result, so a key routed
    either way is exact.
    """
    if hot is None:
        hot = find_hot_keys(df, keys, min_rows, max_listed)
    if not isinstance(hot, DataFrame):
        return df, None
    flagged = df.join(hot.withColumn("_hot", F.lit(True)), list(keys), "left")
    return flagged.where(F.col("_hot").isNull()).drop("_hot"), flagged.where(F.col("_hot")).drop("_hot")


def _chunked_fold(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    element: Column | None,
    element_name: str,
    dedup: bool,
    chunk_width: int,
    latest: Sequence[str] = (),
    latest_nonnull: Sequence[str] = (),
    maxima: Sequence[str] = (),
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    hot_keys: DataFrame | None = None,
    rank_col: str | None = None,
) -> DataFrame:
    order = F.col(order_col)
    base_cols = [F.col(k) for k in keys] + [order.alias(_O), F.floor(order / F.lit(chunk_width)).alias(_CHUNK)]
    base_cols += [F.col(c) for c in dict.fromkeys([*latest, *latest_nonnull, *maxima])]
    if element is not None:
        base_cols.append(element.alias(_E))
    if rank_col is not None:
        base_cols.append(F.col(rank_col).alias(_R))
    base = _keys_present(df, keys).where(order.isNotNull()).select(*base_cols)

    def pair(c: str) -> Column:
        return F.struct(F.col(_O).alias("o"), F.col(c).alias("v"))

    partial = [F.max(pair(c)).alias("_l_" + c) for c in latest]
    partial += [F.max(F.when(F.col(c).isNotNull(), pair(c))).alias("_n_" + c) for c in latest_nonnull]
    partial += [F.max(c).alias("_m_" + c) for c in maxima]
    if element is not None:
        collect = F.collect_set if dedup else F.collect_list
        item = [_O, _E] if rank_col is None else [_O, _R, _E]
        partial.append(F.array_sort(collect(F.struct(*item))).alias(_ITEMS))

    def finish(folded: DataFrame, dedup_items: bool) -> DataFrame:
        out = [F.col(k) for k in keys]
        out += [F.col("_l_" + c).getField("v").alias(c) for c in latest]
        out += [F.col("_n_" + c).getField("v").alias(c) for c in latest_nonnull]
        out += [F.col("_m_" + c).alias(c) for c in maxima]
        if element is not None:
            items = first_per_order(F.col(_ITEMS)) if dedup_items else F.col(_ITEMS)
            out.append(F.transform(items, lambda x: x.getField(_E)).alias(element_name))
        return folded.select(*out)

    def one_step(rows: DataFrame) -> DataFrame:
        return finish(rows.groupBy(*keys).agg(*partial), dedup)

    def two_steps(rows: DataFrame) -> DataFrame:
        # Dealt out by range, also where the rows already lie together by key.
        chunks = rows.repartition(*keys, _CHUNK).groupBy(*keys, _CHUNK).agg(*partial)
        if element is not None and dedup:
            chunks = chunks.withColumn(_ITEMS, first_per_order(F.col(_ITEMS)))
        merge = [F.max("_l_" + c).alias("_l_" + c) for c in latest]
        merge += [F.max("_n_" + c).alias("_n_" + c) for c in latest_nonnull]
        merge += [F.max("_m_" + c).alias("_m_" + c) for c in maxima]
        if element is not None:
            parts = F.array_sort(F.collect_list(F.struct(F.col(_CHUNK), F.col(_ITEMS))))
            merge.append(F.flatten(F.transform(parts, lambda p: p.getField(_ITEMS))).alias(_ITEMS))
        # Chunks cover disjoint id ranges, so concatenating them in chunk order keeps the
        # items sorted and unique per id.
        return finish(chunks.groupBy(*keys).agg(*merge), False)

    if hot_key_rows is None:
        return two_steps(base)
    ordinary, hot = split_hot_keys(base, keys, hot_key_rows, hot=hot_keys)
    if hot is None:
        return one_step(ordinary)
    return one_step(ordinary).unionByName(two_steps(hot))


def collect_children(
    df: DataFrame,
    keys,
    order_col: str,
    element: Column,
    name: str,
    dedup: bool = True,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    hot_keys: DataFrame | None = None,
    rank_col: str | None = None,
) -> DataFrame:
    """Fold each key's child rows into one array in ``order_col`` order.

    ``element`` is the value stored per child (a struct or its JSON text); a
    child without an order value has no place in the history. With
    ``dedup`` each order value gives one element; copies of a row collapse, and
    if copies ever differ the one with the lowest ``rank_col`` wins, then the
    smallest element, the same way on every run.
    With ``dedup=False`` repeated rows stay repeated. Keys with at least
    ``hot_key_rows`` rows are folded in two steps (None: every key); ``hot_keys``
    gives those keys directly when they are already known.
    """
    return _chunked_fold(
        df,
        as_list(keys),
        order_col,
        element,
        name,
        dedup,
        chunk_width,
        hot_key_rows=hot_key_rows,
        hot_keys=hot_keys,
        rank_col=rank_col,
    )


def summarize_children(
    df: DataFrame,
    keys,
    order_col: str,
    latest: Sequence[str] = (),
    latest_nonnull: Sequence[str] = (),
    maxima: Sequence[str] = (),
    element: Column | None = None,
    name: str = "children",
    dedup: bool = True,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Latest values, maxima and the ordered child array of each key in one grouping.

    ``latest`` columns take the value of the highest order (NULL included),
    ``latest_nonnull`` the value of the highest order where it is not NULL, and
    ``maxima`` their maximum ignoring NULLs.
    """
    return _chunked_fold(
        df,
        as_list(keys),
        order_col,
        element,
        name,
        dedup,
        chunk_width,
        latest=latest,
        latest_nonnull=latest_nonnull,
        maxima=maxima,
        hot_key_rows=hot_key_rows,
        hot_keys=hot_keys,
    )


def empty_to_null(c) -> Column:
    """An empty array becomes NULL: a parent without children has no array at all."""
    c = as_col(c)
    return F.when(F.size(c) > 0, c)
