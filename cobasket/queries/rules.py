"""Association rules of the form "users who visit these businesses also visit that one"."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cobasket.operators import rules
from cobasket.queries.common import (
    CANDIDATE_SUPPORT,
    SUPPORT,
    stringify_array,
    resolve_output_path,
    split_pairs_at_cutoff,
    user_pairs,
)
from cobasket.queries.sql import REVIEWS, itemsets_cte

MIN_CONFIDENCE = 0.5
MIN_IMPROVEMENT = 0.05

_RULES = f"""
    rules AS MATERIALIZED (
        SELECT a.items, a.itemset AS antecedent, w.consequent, w.support,
               a.support AS tries, w.support / a.support AS confidence
        FROM (SELECT *, unnest(items) AS consequent FROM itemsets) w
        JOIN itemsets a ON a.items = list_filter(w.items, lambda other: other <> w.consequent)
        WHERE confidence >= {MIN_CONFIDENCE})
"""
_EXPOSURES = """
    exposures AS (
        SELECT items, consequent, confidence, h.basket
        FROM rules JOIN holdings h USING (items)
        ANTI JOIN members m ON m.basket = h.basket AND m.item = consequent)
"""


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent association rules with at least 50% confidence, including their lift."""
    mined_rules = rules.association_rules(
        user_pairs(spark, data_dir), SUPPORT, MIN_CONFIDENCE
    )
    return stringify_array(mined_rules, "antecedent")


ASSOCIATION_RULES_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)}, {_RULES}
    SELECT antecedent, consequent, r.support, confidence,
           confidence / (c.support / (SELECT count(DISTINCT basket) FROM members)) AS lift
    FROM rules r JOIN itemsets c ON c.items = [consequent]
"""


def productive_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules where each antecedent item adds at least five percentage points of confidence.

    This excludes the many rules that are redundant with a shorter rule or only reflect a very
    popular consequent.
    """
    pairs = user_pairs(spark, data_dir)
    mined_rules = rules.productive_rules(
        pairs, SUPPORT, MIN_CONFIDENCE, MIN_IMPROVEMENT
    )
    return stringify_array(mined_rules, "antecedent")


PRODUCTIVE_RULES_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)}, {_RULES},
    supports AS (SELECT items, support FROM itemsets
                 UNION ALL SELECT [], count(DISTINCT basket) FROM members),
    shortened AS (SELECT *, list_filter(items, lambda other: other <> dropped) AS subset
                  FROM (SELECT *, unnest(items) AS dropped FROM rules))
    SELECT antecedent, consequent, r.support, confidence,
           confidence - max(whole.support / rest.support) AS improvement
    FROM shortened r
    JOIN supports rest ON rest.items = subset
    JOIN supports whole ON whole.items = list_sort(list_append(subset, consequent))
    GROUP BY r.items, antecedent, consequent, r.support, confidence
    HAVING bool_and(r.support * rest.support - whole.support * r.tries
                    >= {MIN_IMPROVEMENT} * r.tries * rest.support)
"""


def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five new businesses per user from the rules that match their basket."""
    pairs = user_pairs(spark, data_dir)
    mined_rules = rules.association_rules(pairs, SUPPORT, MIN_CONFIDENCE)
    recommendations = rules.recommend_by_rules(pairs, mined_rules, limit=5)
    return recommendations.toDF("user_id", "position", "business_id", "confidence")


RULE_RECOMMENDATIONS_SQL = f"""
    {itemsets_cte(REVIEWS, SUPPORT)}, {_RULES}, {_EXPOSURES}
    SELECT basket AS user_id,
           row_number() OVER (PARTITION BY basket ORDER BY best DESC, consequent)::INT AS position,
           consequent AS business_id, best AS confidence
    FROM (SELECT basket, consequent, max(confidence) AS best FROM exposures GROUP BY ALL)
    QUALIFY position <= 5
"""


def rule_holdout_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Mine and save rules from pre-cutoff data, then measure their hit rates on the holdout set."""
    train_pairs, holdout_pairs = split_pairs_at_cutoff(spark, data_dir)
    path = resolve_output_path(spark, output_dir, "rules")
    rules.association_rules(
        train_pairs, CANDIDATE_SUPPORT, MIN_CONFIDENCE
    ).write.parquet(path)
    rule_metrics = rules.evaluate_rules(
        spark.read.parquet(path), train_pairs, holdout_pairs
    )
    return stringify_array(rule_metrics, "antecedent").drop("support", "lift")


RULE_HOLDOUT_EVALUATION_SQL = f"""
    {itemsets_cte(f"{REVIEWS} AND is_past", CANDIDATE_SUPPORT)}, {_RULES}, {_EXPOSURES},
    later AS (SELECT DISTINCT basket, item FROM ({REVIEWS}) WHERE NOT is_past)
    SELECT antecedent, r.consequent, r.confidence, count(e.basket) AS exposed,
           count(l.basket) AS converted, converted / nullif(exposed, 0) AS hit_rate
    FROM rules r
    LEFT JOIN exposures e ON e.items = r.items AND e.consequent = r.consequent
    LEFT JOIN later l ON l.basket = e.basket AND l.item = r.consequent
    GROUP BY r.items, antecedent, r.consequent, r.confidence
"""
