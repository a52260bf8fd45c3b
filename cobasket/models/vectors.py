"""Item embeddings computed by power iteration on the basket-item graph.

Baskets are initialized with random vectors. Each step sets an item's vector to the mean of its
baskets and a basket's vector to the mean of its items, so co-occurring items become similar.
Whitening keeps the item vectors from collapsing to one point, so they approximate the graph's
leading eigenvectors. No item pairs are generated, and only a small covariance matrix is collected
to the driver. Similar baskets are averaged in the same task, so only item vectors are shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    expr,
    monotonically_increasing_id,
    posexplode,
)

from cobasket.operators.neighbourhoods import PartitionedBaskets, item_neighbourhoods
from cobasket.plans.scratch import materialize
from cobasket.validation import require_at_least

# Variances are floored at this fraction of the largest, so whitening does not amplify noise.
_VARIANCE_FLOOR = 1e-3


def item_vectors(
    pairs: DataFrame,
    dimensions: int,
    min_support: int = 1,
    steps: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``(item, support, vector)`` with unit vectors for items that meet ``min_support``."""
    require_at_least(1, dimensions=dimensions, min_support=min_support, steps=steps)
    vector_cols = [f"x{i}" for i in range(dimensions)]
    candidate_items = item_neighbourhoods(pairs).filter(
        F.col("row_count") >= min_support
    )
    item_codes = materialize(
        candidate_items.withColumn("code", monotonically_increasing_id())
    )
    baskets = PartitionedBaskets.of(pairs, item_codes)
    basket_window = Window.partitionBy("basket", "home")

    def average_vectors(group_col: str, df: DataFrame, min_count: int = 1) -> DataFrame:
        return materialize(
            df.groupBy(group_col)
            .agg(
                expr("count(*) AS support"),
                *(expr(f"sum({col}) / count(*) {col}") for col in vector_cols),
            )
            .filter(F.col("support") >= min_count)
        )

    init_exprs = [
        f"hash({seed}, '{col}', basket) / pow(2, 31) AS {col}" for col in vector_cols
    ]
    vectors = average_vectors(
        "code", baskets.members().selectExpr("code", *init_exprs), min_support
    )
    for _ in range(steps):
        basket_means = baskets.join(
            vectors.drop("support"), fan_out=1 + dimensions // 4
        ).select(
            "code", *(avg(col).over(basket_window).alias(col) for col in vector_cols)
        )
        if baskets.hot is not None:
            hot_basket_means = average_vectors(
                "basket", baskets.hot.join(vectors, "code")
            )
            basket_means = basket_means.union(
                baskets.hot.join(hot_basket_means, "basket").select(
                    basket_means.columns
                )
            )
        vectors = average_vectors("code", basket_means, min_support)

    # A zero vector cannot be normalized, so it falls back to the first basis vector.
    norm_expr = f"sqrt({' + '.join(f'{col} * {col}' for col in vector_cols)})"
    normalized_exprs = [
        f"if(length > 0, {col} / length, {int(col == vector_cols[0])})"
        for col in vector_cols
    ]
    return (
        _whiten(vectors, vector_cols)
        .join(item_codes, "code")
        .withColumn("length", expr(norm_expr))
        .selectExpr(
            "item", "support", f"array({', '.join(normalized_exprs)}) AS vector"
        )
    )


def _whiten(vectors: DataFrame, vector_cols: list[str]) -> DataFrame:
    """Apply PCA whitening: centre ``vector_cols`` and equalize the variance in all directions."""
    moments = (
        vectors.select(
            *vector_cols, posexplode(array(*vector_cols)).alias("row", "value")
        )
        .groupBy("row")
        .agg(avg("value"), *(expr(f"avg(value * {col})") for col in vector_cols))
        .collect()
    )
    if not moments:
        return vectors
    moment_matrix = np.array(sorted(moments))
    means = moment_matrix[:, 1]
    variances, eigenvectors = np.linalg.eigh(
        moment_matrix[:, 2:] - np.outer(means, means)
    )
    min_variance = max(variances[-1] * _VARIANCE_FLOOR, np.finfo(float).eps)
    whitening_matrix = eigenvectors / np.sqrt(np.maximum(variances, min_variance))

    def build_projection(weights: np.ndarray) -> Column:
        terms = zip(vector_cols, means, weights, strict=True)
        return expr(
            " + ".join(
                f"({col} - {mean:.17e}) * {weight:.17e}" for col, mean, weight in terms
            )
        )

    return vectors.withColumns(
        dict(zip(vector_cols, map(build_projection, whitening_matrix.T), strict=True))
    )
