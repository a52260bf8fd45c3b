"""Association rule mining, rule-based recommendation and holdout evaluation."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    try_divide,
)

from cobasket.operators.baskets import count_baskets
from cobasket.operators.borders import with_subsets
from cobasket.operators.containment import find_containing_baskets
from cobasket.operators.mining import frequent_itemsets
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.ranking import top_per_group
from cobasket.plans.scratch import materialize
from cobasket.validation import require_at_least, require_fraction


def association_rules(
    pairs: DataFrame, min_support: int, min_confidence: float
) -> DataFrame:
    """Mine association rules with a single-item consequent.

    Returns ``(antecedent, consequent, support, confidence, lift)``. ``support`` is the support of
    the full itemset, ``confidence`` is that divided by the antecedent's support, and ``lift`` is
    the confidence divided by the fraction of all baskets that contain the consequent.
    """
    require_fraction(min_confidence=min_confidence)
    rules = _generate_rules(pairs, min_support).filter(
        col("confidence") >= min_confidence
    )
    lift = col("confidence") / try_divide("base.hits", "base.tries")
    return rules.select(
        "antecedent", "consequent", "support", "confidence", lift.alias("lift")
    )


def productive_rules(
    pairs: DataFrame, min_support: int, min_confidence: float, min_improvement: float
) -> DataFrame:
    """Mine association rules with no redundant antecedent items.

    Returns ``(antecedent, consequent, support, confidence, improvement)``. ``improvement`` is the
    minimum confidence lost by dropping one item from the antecedent (based on Webb, 2006). The
    confidence of an empty antecedent is the fraction of all baskets that contain the consequent.
    """
    require_fraction(min_confidence=min_confidence, min_improvement=min_improvement)
    rules = materialize(_generate_rules(pairs, min_support))
    subrules = rules.selectExpr("antecedent AS subset", "consequent", "own AS without")
    hits, trials, subrule_hits, subrule_trials = (
        col(name).cast("decimal(18, 0)")
        for name in ("own.hits", "own.tries", "without.hits", "without.tries")
    )
    # Compare with integer arithmetic, since 0.60 - 0.55 is less than 0.05 in floating point.
    threshold = Fraction(str(min_improvement))
    gain = (hits * subrule_trials - subrule_hits * trials) * threshold.denominator
    return (
        rules.filter(col("confidence") >= min_confidence)
        .withColumn("dropped", explode("antecedent"))
        .withColumn("subset", array_remove("antecedent", col("dropped")))
        .join(subrules, ["subset", "consequent"], "left")
        .withColumn("without", coalesce("without", "base"))
        .groupBy("antecedent", "consequent", "support", "confidence")
        .agg(
            expr("confidence - max(without.hits / without.tries) AS improvement"),
            bool_and(gain >= trials * subrule_trials * threshold.numerator).alias(
                "is_productive"
            ),
        )
        .filter("is_productive")
        .drop("is_productive")
    )


def recommend_by_rules(pairs: DataFrame, rules: DataFrame, limit: int) -> DataFrame:
    """Recommend the highest-confidence consequents that are not already in each basket.

    Returns ``(basket, position, item, confidence)``.
    """
    require_at_least(1, limit=limit)
    rules = materialize(
        rules.withColumnsRenamed({"antecedent": "itemset", "consequent": "item"})
    )
    candidates = (
        find_containing_baskets(pairs, rules)
        .join(rules, "itemset")
        .groupBy("basket", "item")
        .agg(F.max("confidence").alias("confidence"))
    )
    consequents = materialize(rules.select("item").distinct())
    existing = (
        pairs.join(consequents, "item", "left_semi").select("basket", "item").distinct()
    )
    new_items = candidates.join(existing, ["basket", "item"], "left_anti")
    top_items = top_per_group(
        new_items, ["basket"], [desc("confidence"), "item"], limit
    )
    return top_items.select("basket", "position", "item", "confidence")


def evaluate_rules(
    rules: DataFrame, training: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Evaluate rules mined from the ``training`` pairs against later ``holdout`` pairs.

    Adds three columns: ``exposed`` counts the training baskets with the antecedent but not the
    consequent, ``converted`` counts those that added the consequent in ``holdout``, and
    ``hit_rate`` is ``converted / exposed``, or null if no basket was exposed.
    """
    new_pairs = (
        holdout.select("basket", "item")
        .distinct()
        .join(
            training.select("basket", "item").distinct(),
            ["basket", "item"],
            "left_anti",
        )
        .withColumnRenamed("item", "consequent")
    )
    conversions = (
        find_containing_baskets(training, rules.selectExpr("antecedent AS itemset"))
        .withColumnRenamed("itemset", "antecedent")
        .join(rules.select("antecedent", "consequent"), "antecedent")
        .join(new_pairs, ["basket", "consequent"], "left_semi")
        .groupBy("antecedent", "consequent")
        .agg(count("*").alias("converted"))
    )
    antecedent_support = F.round(col("support") / col("confidence")).cast("long")
    return (
        rules.withColumn("exposed", antecedent_support - col("support"))
        .join(conversions, ["antecedent", "consequent"], "left")
        .fillna({"converted": 0})
        .withColumn("hit_rate", try_divide("converted", "exposed"))
    )


def _generate_rules(pairs: DataFrame, min_support: int) -> DataFrame:
    """Generate all single-consequent rules from the frequent itemsets, with their raw counts.

    ``own`` holds the numerator (``hits``) and denominator (``tries``) of the rule's confidence.
    ``base`` holds the same for the consequent's base rate across all baskets.
    """
    require_at_least(1, min_support=min_support)
    frequent, basket_count = run_concurrently(
        pairs.sparkSession,
        lambda: materialize(frequent_itemsets(pairs, min_support)),
        lambda: count_baskets(pairs),
    )
    antecedents = frequent.selectExpr(
        "itemset AS subset", "support AS antecedent_support"
    )
    singletons = frequent.filter("k = 1").selectExpr(
        "itemset[0] AS item", "support AS item_support"
    )
    return (
        with_subsets(frequent)
        .join(antecedents, "subset")
        .join(singletons, "item")
        .select(
            col("subset").alias("antecedent"),
            col("item").alias("consequent"),
            "support",
            (col("support") / col("antecedent_support")).alias("confidence"),
            expr("(support AS hits, antecedent_support AS tries) AS own"),
            expr(f"(item_support AS hits, {basket_count}L AS tries) AS base"),
        )
    )
