"""Market-basket analysis on Spark. Exports the core API, from input rows to association rules."""

from cobasket.operators.baskets import as_pairs, large_baskets, pairs_from_lists
from cobasket.operators.candidates import candidate_itemsets
from cobasket.operators.containment import count_support
from cobasket.operators.mining import frequent_itemsets, frequent_pairs
from cobasket.operators.rules import association_rules
from cobasket.plans.scratch import scratch_scope
from cobasket.session import cluster_session, local_session

__all__ = [
    "as_pairs",
    "association_rules",
    "candidate_itemsets",
    "cluster_session",
    "count_support",
    "frequent_itemsets",
    "frequent_pairs",
    "large_baskets",
    "local_session",
    "pairs_from_lists",
    "scratch_scope",
]
