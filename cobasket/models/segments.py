"""K-means segmentation of baskets by category distribution."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cobasket.plans.ranking import number_rows
from cobasket.plans.scratch import materialize, scratch_path, snapshot
from cobasket.validation import require_at_least, require_fraction

# Distances within this tolerance are treated as equal, to allow for floating-point error.
_FLOAT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Segments:
    """Segment assignments and centroids.

    ``members`` is ``(basket, segment, distance)``; ``means`` is ``(segment, category, share)``.
    ``distance`` is the squared Euclidean distance from a basket's profile to its centroid.
    """

    members: DataFrame
    means: DataFrame


def category_profiles(labelled_pairs: DataFrame) -> DataFrame:
    """Return ``(basket, category, share)``: the fraction of each basket's rows per category."""
    counts = materialize(labelled_pairs.groupBy("basket", "category").count())
    totals = materialize(counts.groupBy("basket").agg(F.sum("count").alias("total")))
    return counts.join(totals, "basket").selectExpr(
        "basket", "category", "count / total AS share"
    )


def find_segments(
    profiles: DataFrame, segments: int, seed: int = 0, settled_share: float = 0.99
) -> Segments:
    """Cluster the profiles, using one feature per category.

    Baskets are reassigned to their nearest centroid until at least ``settled_share`` of them have
    no closer centroid than their own. Each iteration lowers the sum of distances.
    """
    require_at_least(2, segments=segments)
    require_fraction(settled_share=settled_share)
    profiles = materialize(profiles)
    assignments = materialize(_cluster(profiles, segments, seed))
    while True:
        centroids = materialize(
            profiles.join(assignments, "basket")
            .groupBy("segment", "category")
            .agg(F.sum("share").alias("share"))
            .join(assignments.groupBy("segment").count(), "segment")
            .selectExpr("segment", "category", "share / count AS share")
        )
        distances = _with_distances(profiles, assignments, centroids)
        members = snapshot(distances, settled=expr("count_if(nearest = segment)"))
        if members.metrics["settled"] >= settled_share * members.rows:
            return Segments(members.frame.drop("nearest"), centroids)
        assignments = members.frame.selectExpr("basket", "nearest AS segment")


def _with_distances(
    profiles: DataFrame, assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return ``(basket, segment, distance, nearest)``, preferring the current segment on ties."""
    # |x - m|^2 = |m|^2 + the sum of x * (x - 2m) over the categories present in the basket.
    squared_norms = dict(
        centroids.groupBy("segment").agg(expr("sum(share * share)")).collect()
    ) or {0: 0.0}
    share = col("share")
    by_category = centroids.groupBy("category").pivot("segment", [*squared_norms])
    distances = [
        (squared_norm + F.sum(share * (share - 2 * zeroifnull(str(segment)))))
        for segment, squared_norm in squared_norms.items()
    ]
    current_distance = map_from_arrays(lit([*squared_norms]), "distances")[
        col("segment")
    ]
    nearest = array_min(arrays_zip("distances", lit([*squared_norms]).alias("segment")))
    closer_segment = when(
        nearest["distances"] < current_distance - _FLOAT_TOLERANCE, nearest["segment"]
    )
    return (
        profiles.join(by_category.sum("share"), "category")
        .groupBy("basket")
        .agg(array(*distances).alias("distances"))
        .join(assignments, "basket")
        .select(
            "basket",
            "segment",
            greatest(current_distance, lit(0.0)).alias("distance"),
            coalesce(closer_segment, "segment").alias("nearest"),
        )
    )


def _cluster(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Return initial ``(basket, segment)`` assignments from MLlib k-means on sparse vectors."""
    spark = profiles.sparkSession
    categories = materialize(profiles.select("category").distinct())
    category_index = snapshot(number_rows(categories, [], ["category"]))
    if not category_index.rows:
        return profiles.selectExpr("basket", "0 AS segment")

    # Spark SQL cannot build a sparse vector, so write its fields to Parquet as a struct and read
    # them back as a VectorUDT.
    path = scratch_path(spark, "vectors")
    fields = f"0Y AS type, {category_index.rows} AS size, entries.axis AS indices, entries.share AS values"
    (
        profiles.join(category_index.frame, "category")
        .groupBy("basket")
        .agg(
            expr(
                "sort_array(collect_list((int(position - 1) AS axis, share))) AS entries"
            )
        )
        .selectExpr("basket", f"struct({fields}) AS features")
        .write.parquet(path)
    )
    schema = StructType([profiles.schema["basket"]]).add("features", VectorUDT())
    vectors = spark.read.schema(schema).parquet(path)
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=1e-3, predictionCol="segment"
    )
    return k_means.fit(vectors).transform(vectors).select("basket", "segment")
