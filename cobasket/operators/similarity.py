"""Jaccard similarity between baskets. Transpose the pairs to compare items instead.

In each candidate pair, ``x`` is the smaller basket and ``y`` is the larger.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from cobasket.functions.itemsets import jaccard
from cobasket.operators.baskets import large_baskets
from cobasket.operators.mining.codebook import Codebook
from cobasket.plans.limits import MAX_CROWD_SIZE, POPULAR_ITEM_ROWS
from cobasket.plans.ranking import number_rows
from cobasket.plans.scratch import materialize, snapshot
from cobasket.plans.skew import Salting, find_keys_above, split_by_keys
from cobasket.validation import require_fraction

_HASHES_PER_BAND = 3

_CANDIDATE_COLUMNS = ["x", "size_x", "y", "size_y"]


def similar_baskets(
    pairs: DataFrame, min_jaccard: float, larger_than: int = 0
) -> DataFrame:
    """Find all basket pairs with a Jaccard similarity of at least ``min_jaccard``.

    Returns ``(basket_a, basket_b, shared, jaccard)``. This is an exact similarity join using prefix
    filtering: with items sorted by ascending frequency, similar baskets have overlapping prefixes.
    Popular items sort last, so they only generate a candidate pair if both baskets consist mostly
    of popular items.
    """
    require_fraction(min_jaccard=min_jaccard)
    basket_items = large_baskets(pairs, larger_than)
    threshold = Fraction(str(min_jaccard))
    return _verify_candidates(
        basket_items, _prefix_candidates(basket_items, threshold), threshold
    )


def approx_similar_baskets(
    pairs: DataFrame, min_jaccard: float, larger_than: int = 0, miss_rate: float = 0.002
) -> DataFrame:
    """Approximate :func:`similar_baskets` using MinHash LSH.

    A similar pair is missed with probability at most ``miss_rate``. Every returned pair is
    verified. Oversized buckets skip the self-join, and their baskets go through the exact prefix
    filter instead.
    """
    require_fraction(min_jaccard=min_jaccard, miss_rate=miss_rate)
    basket_items = large_baskets(pairs, larger_than)
    threshold = Fraction(str(min_jaccard))
    buckets = materialize(_lsh_buckets(basket_items, min_jaccard, miss_rate))
    oversized_keys = snapshot(
        find_keys_above(buckets, ["bucket"], MAX_CROWD_SIZE.of(pairs))
    )
    small_buckets, oversized_buckets = split_by_keys(
        buckets, ["bucket"], oversized_keys
    )
    candidates = (
        _alias_join_side(small_buckets, "x", "bucket")
        .join(_alias_join_side(small_buckets, "y", "bucket"), "bucket")
        .filter(_passes_size_filter(threshold))
        .select(_CANDIDATE_COLUMNS)
    )
    if oversized_buckets is not None:
        fallback_baskets = materialize(oversized_buckets.select("basket").distinct())
        fallback_items = materialize(
            basket_items.join(fallback_baskets, "basket", "left_semi")
        )
        candidates = candidates.unionByName(
            _prefix_candidates(fallback_items, threshold)
        )
    return _verify_candidates(basket_items, candidates.distinct(), threshold)


def _lsh_buckets(
    basket_items: DataFrame, min_jaccard: float, miss_rate: float
) -> DataFrame:
    """Return ``(basket, basket_size, bucket)`` for each band of a basket's MinHash signature."""
    # Use fewer hashes per band at low thresholds, which would otherwise need too many bands.
    num_hashes = max(
        n for n in range(1, _HASHES_PER_BAND + 1) if n == 1 or min_jaccard**n >= 0.1
    )
    band_miss_rate = 1 - min_jaccard**num_hashes
    num_bands = (
        max(1, ceil(log(miss_rate) / log(band_miss_rate))) if band_miss_rate else 1
    )
    minhashes = [F.min(xxhash64("band", lit(n), "item")) for n in range(num_hashes)]
    return (
        basket_items.withColumn("item", xxhash64("item"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .groupBy("basket", "basket_size", "band")
        .agg(xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _prefix_candidates(basket_items: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate basket pairs by prefix filtering.

    If two baskets share ``t`` items, at least ``t - n`` items come ``after`` the ``n``-th shared
    item. Rare items are joined on an extended prefix that covers the first few matches, all of
    which are required. Popular items are joined only where they could be the first match, which
    excludes them from most prefixes.
    """
    size = col("basket_size")
    suffix_size = col("after")
    lookahead = when(col("is_popular"), 1).otherwise(_min_prefix_overlap(size))
    ranked = _encode_by_frequency(basket_items).withColumn("lookahead", lookahead)
    prefixes = materialize(
        ranked.filter(suffix_size + lookahead >= _ceil_multiply(size, threshold))
    )
    salting = Salting.measure(prefixes, "item", POPULAR_ITEM_ROWS.of(basket_items))

    def alias_side(df: DataFrame, side: str, *extra_cols: str) -> DataFrame:
        renamed = [f"{column} AS {column}_{side}" for column in ("after", "popular")]
        return _alias_join_side(df, side, *salting.keys, *renamed, *extra_cols)

    x_prefixes = prefixes.filter(
        suffix_size + lookahead >= _min_overlap(2 * size, threshold)
    )
    min_rare_matches = _required_overlap(threshold) - least("popular_x", "popular_y")
    required_matches = least(min_rare_matches, _min_prefix_overlap(col("size_x")))
    return (
        alias_side(salting.scatter(prefixes, "basket"), "y")
        .join(
            alias_side(salting.replicate(x_prefixes), "x", "lookahead").hint("merge"),
            salting.keys,
        )
        .filter(_passes_size_filter(threshold))
        .filter(
            least("after_x", "after_y") + col("lookahead")
            >= _required_overlap(threshold)
        )
        .groupBy(*_CANDIDATE_COLUMNS, required_matches.alias("certain"))
        .count()
        .filter("count >= certain")
        .select(_CANDIDATE_COLUMNS)
    )


def _min_prefix_overlap(size: Column) -> Column:
    """Return the number of prefix items two baskets must share before full verification."""
    return 3 + shiftright(size, 3)


def _encode_by_frequency(basket_items: DataFrame) -> DataFrame:
    """Encode items in frequency order and add the counts used by the prefix filter.

    ``after`` counts the later items in the basket, and ``popular`` counts its popular items.
    """
    codebook = Codebook.build(basket_items)
    encoded = materialize(codebook.encode_pairs(basket_items, "basket_size"))
    flagged = encoded.withColumn("is_popular", col("item") >= codebook.popular_from)
    return number_rows(flagged, ["basket", "is_popular"], ["item"]).selectExpr(
        *flagged.columns,
        "if(is_popular, group_size, basket_size) - position AS after",
        "if(is_popular, group_size, basket_size - group_size) AS popular",
    )


def _verify_candidates(
    basket_items: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the candidate pairs whose exact Jaccard similarity meets ``threshold``.

    Counts the overlap by looking up each item of the smaller basket in the larger one.
    """
    candidates = materialize(candidates)
    overlap = col("shared")

    def select_items(side: str) -> DataFrame:
        return basket_items.selectExpr(f"basket AS {side}", "item")

    return (
        candidates.join(select_items("x"), "x")
        .join(
            select_items("y").join(candidates, "y", "left_semi"),
            ["y", "item"],
            "left_semi",
        )
        .groupBy(_CANDIDATE_COLUMNS)
        .agg(count("*").alias("shared"))
        .filter(overlap >= _required_overlap(threshold))
        .select(
            least("x", "y").alias("basket_a"),
            greatest("x", "y").alias("basket_b"),
            overlap,
            jaccard(overlap, col("size_x"), col("size_y")).alias("jaccard"),
        )
    )


def _alias_join_side(df: DataFrame, side: str, *extra_cols: str) -> DataFrame:
    return df.selectExpr(
        f"basket AS {side}", f"basket_size AS size_{side}", *extra_cols
    )


def _passes_size_filter(threshold: Fraction) -> Column:
    is_ordered = expr("size_x < size_y OR (size_x = size_y AND x < y)")
    return is_ordered & (col("size_x") >= _required_overlap(threshold))


def _required_overlap(threshold: Fraction) -> Column:
    return _min_overlap(col("size_x") + col("size_y"), threshold)


def _min_overlap(total_size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap required of two baskets whose sizes sum to ``total_size``."""
    return _ceil_multiply(total_size, threshold / (1 + threshold))


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    """Compute ``ceil(value * factor)`` with integers, so rounding errors cannot drop a pair."""
    operand = value if factor.denominator < 2**20 else value.cast("decimal(19, 0)")
    scaled = operand * factor.numerator + (factor.denominator - 1)
    return call_function("div", scaled, lit(factor.denominator))
