"""Re-identification risk of baskets, given an attacker who knows some of their items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    monotonically_increasing_id,
    sort_array,
)

from cobasket.operators.containment import count_support, find_containing_baskets
from cobasket.operators.mining import frequent_itemsets
from cobasket.operators.mining.codebook import Codebook
from cobasket.operators.mining.packing import explode_tails
from cobasket.plans.limits import MAX_BASKET_WIDTH
from cobasket.plans.partitioning import collect_by, repartition_for_explode, task_count
from cobasket.plans.scratch import Snapshot, materialize, snapshot


def reidentification_risk(pairs: DataFrame) -> DataFrame:
    """Return ``(basket, basket_size, unique_items, unique_pairs, crowd)`` for each basket.

    ``unique_items`` counts the items that occur in no other basket. ``unique_pairs`` counts the
    pairs of remaining items that co-occur in no other basket. ``crowd`` is the anonymity set size:
    the number of baskets that contain all items of this one, including itself. Wide baskets derive
    ``unique_pairs`` as total pairs minus shared pairs, which avoids enumerating them.
    """
    members = materialize(pairs.select("basket", "item").distinct())
    codebook = Codebook.build(members, min_rows=2, related_together=True)
    encoded = members.join(codebook.table, "item", "left")
    is_wide = col("shared") > MAX_BASKET_WIDTH.of(pairs)
    baskets = snapshot(
        encoded.groupBy("basket")
        .agg(count("*").alias("basket_size"), count("code").alias("shared"))
        .withColumn("number", monotonically_increasing_id()),
        wide=count_if(is_wide),
    )
    shared_items = materialize(
        encoded.filter("code IS NOT NULL")
        .join(baskets.frame, "basket")
        .selectExpr("number AS basket", "code AS item", "shared")
    )
    items = sort_array(collect_list("item")).alias("itemset")
    narrow = snapshot(
        collect_by(shared_items.filter(~is_wide), ["basket"], items),
        pairs=expr("coalesce(sum(size(itemset) / 2 * size(itemset)), 0)"),
    )
    wide = (
        materialize(shared_items.filter(is_wide)) if baskets.metrics["wide"] else None
    )

    unique_pairs = _count_unique_pairs(narrow, wide, codebook).toDF(
        "number", "unique_pairs"
    )
    basket_stats = materialize(
        baskets.frame.join(unique_pairs, "number", "left")
        .fillna({"unique_pairs": 0})
        .withColumn("unique_items", col("basket_size") - col("shared"))
    )
    # A basket with a unique item or pair has an anonymity set of size 1, so it needs no lookup.
    candidates = basket_stats.filter("unique_items + unique_pairs = 0").selectExpr(
        "number AS basket"
    )
    narrow_candidates = materialize(
        narrow.frame.join(candidates, "basket", "left_semi")
    )
    set_sizes = count_support(shared_items, narrow_candidates, "crowd").select(
        "basket", "crowd"
    )
    if wide is not None:
        set_sizes = set_sizes.union(
            _wide_anonymity_set_sizes(
                wide, materialize(wide.join(candidates, "basket", "semi"))
            )
        )
    return basket_stats.join(
        set_sizes.toDF("number", "crowd"), "number", "left"
    ).selectExpr(
        "basket",
        "basket_size",
        "unique_items",
        "unique_pairs",
        "coalesce(crowd, 1) AS crowd",
    )


def _pair_owners(narrow: Snapshot, codebook: Codebook) -> DataFrame:
    """Return ``(itemset, owner)`` per pair: its only narrow basket, or null if there are several.

    A rare item's tails are co-located first, so its pairs are never shuffled individually.
    """
    tails = (
        repartition_for_explode(narrow.frame, narrow.metrics["pairs"], "basket")
        .selectExpr("*", "posexplode(itemset) AS (place, a)")
        .filter("place + 1 < size(itemset)")
        .selectExpr("basket", "a", "slice(itemset, place + 2, size(itemset)) AS tail")
    )

    def find_owners(df: DataFrame, *partition_cols: str) -> DataFrame:
        return (
            explode_tails(df)
            .groupBy(*partition_cols, "a", "b")
            .agg(expr("if(count(*) = 1, min(basket), NULL) AS owner"))
            .selectExpr("array(a, b) AS itemset", "owner")
        )

    num_tasks = task_count(tails.sparkSession, narrow.metrics["pairs"])
    is_rare = codebook.is_rare_leader(col("a"), 2)
    rare_tails = tails.filter(is_rare).withColumn(
        "block", codebook.block("a", num_tasks)
    )
    return find_owners(rare_tails.repartition(num_tasks, "block"), "block").union(
        find_owners(tails.filter(~is_rare))
    )


def _count_unique_pairs(
    narrow: Snapshot, wide: DataFrame | None, codebook: Codebook
) -> DataFrame:
    """Return unique pair counts as ``(basket, count)``. Baskets with none may be omitted."""
    owners = _pair_owners(narrow, codebook)
    if wide is None:
        return owners.dropna().groupBy("owner").count()

    owners = materialize(owners)
    shared_pairs = frequent_itemsets(wide, 2, min_size=2, max_size=2).select("itemset")
    matches = materialize(
        find_containing_baskets(
            wide, owners.select("itemset").union(materialize(shared_pairs))
        )
    )
    wide_counts = (
        wide.select("basket", "shared")
        .distinct()
        .join(matches.groupBy("basket").count(), "basket", "left")
        .selectExpr("basket", "shared * (shared - 1) DIV 2 - coalesce(count, 0)")
    )
    narrow_counts = (
        owners.dropna().join(matches, "itemset", "left_anti").groupBy("owner").count()
    )
    return narrow_counts.union(wide_counts)


def _wide_anonymity_set_sizes(wide: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``(basket, crowd)``, checking only wide baskets with the candidate's rarest item."""
    other_baskets = wide.selectExpr("basket AS other", "item")
    rarest = candidates.groupBy("basket").agg(F.min("item").alias("item"))
    return (
        candidates.join(
            materialize(rarest.join(other_baskets, "item").drop("item")), "basket"
        )
        .join(other_baskets, ["other", "item"], "left_semi")
        .groupBy("basket", "other", "shared")
        .count()
        .groupBy("basket")
        .agg(expr("count_if(count = shared) AS crowd"))
    )
