"""Jobs that mine frequent itemsets and write a report.

Each job writes ``itemsets``, a table partitioned by section and size, and ``report``, the same
itemsets as text, to its output directory. Jobs that read a pair file write lines with more than two
fields to ``quarantine``. Each job returns the table: ``(section, k, itemset, support)``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from cobasket.filesystem import child
from cobasket.operators.baskets import as_pairs, large_baskets
from cobasket.operators.candidates import (
    PRUNING_RULES,
    candidate_itemsets,
    verify_candidates,
)
from cobasket.operators.listings import (
    get_businesses_in_state,
    filter_reviews_by_business,
)
from cobasket.plans.concurrency import run_concurrently
from cobasket.plans.scratch import materialize, scratch_scope
from cobasket.sources.itemset_table import to_sections, read_itemsets, write_itemsets
from cobasket.sources.pair_files import PAIR_COLUMNS, classify_lines, write_pairs_csv
from cobasket.sources.reports import LIST_STYLE, TUPLE_STYLE, ReportStyle, write_report
from cobasket.sources.text import read_lines
from cobasket.validation import require_at_least, require_one_of

USER_BASKETS = 1
BUSINESS_BASKETS = 2

# The (basket, item) columns of a pair file for each case.
_COLUMNS_BY_CASE = {
    USER_BASKETS: ("user_id", "business_id"),
    BUSINESS_BASKETS: ("business_id", "user_id"),
}


def mine_baskets(
    spark: SparkSession,
    case: int,
    support: int,
    chunks: int,
    input_path: str,
    output_path: str,
) -> DataFrame:
    """Mine a pair file and write a list-style report.

    Case 1 groups businesses into baskets by user; case 2 groups users by business.
    """
    require_one_of(_COLUMNS_BY_CASE, case=case)
    require_at_least(1, support=support, chunks=chunks)

    def mine(pairs: DataFrame) -> DataFrame:
        return candidate_itemsets(pairs, support, chunks)

    return _mine_pair_file(spark, input_path, output_path, mine, LIST_STYLE, case)


def mine_two_pass(
    spark: SparkSession, support: int, chunks: int, input_path: str, output_path: str
) -> DataFrame:
    """Find candidates in user baskets, recount their support, and write a list-style report.

    The second pass reuses no counts from the first, so it is an independent check.
    """
    require_at_least(1, support=support, chunks=chunks)

    def mine(pairs: DataFrame) -> DataFrame:
        return verify_candidates(
            pairs, candidate_itemsets(pairs, support, chunks), support
        )

    return _mine_pair_file(spark, input_path, output_path, mine, LIST_STYLE)


def mine_large_baskets(
    spark: SparkSession,
    size_filter: int,
    support: int,
    chunks: int,
    input_path: str,
    output_path: str,
    rule: str = "none",
    never_frequent: Sequence[str] = (),
) -> DataFrame:
    """Mine user baskets with more than ``size_filter`` businesses and write a tuple-style report.

    See :mod:`cobasket.operators.candidates` for ``rule`` and ``never_frequent``.
    """
    require_at_least(0, size_filter=size_filter)
    require_at_least(1, support=support, chunks=chunks)
    require_one_of(PRUNING_RULES, rule=rule)

    def mine(pairs: DataFrame) -> DataFrame:
        filtered_pairs = large_baskets(pairs, size_filter)
        return candidate_itemsets(
            filtered_pairs, support, chunks, rule, never_frequent=never_frequent
        )

    return _mine_pair_file(spark, input_path, output_path, mine, TUPLE_STYLE)


def mine_item_pruned(
    spark: SparkSession,
    size_filter: int,
    support: int,
    chunks: int,
    input_path: str,
    output_path: str,
) -> DataFrame:
    """Mine large baskets, admitting only candidates whose items survived the previous size."""
    return mine_large_baskets(
        spark, size_filter, support, chunks, input_path, output_path, "items"
    )


def mine_subset_pruned(
    spark: SparkSession,
    size_filter: int,
    support: int,
    chunks: int,
    input_path: str,
    output_path: str,
) -> DataFrame:
    """Mine large baskets, admitting only candidates with two frequent subsets.

    An empty business id still counts towards a basket's size, but is never frequent.
    """
    return mine_large_baskets(
        spark,
        size_filter,
        support,
        chunks,
        input_path,
        output_path,
        "two_subsets",
        [""],
    )


def mine_state_reviews(
    reviews: DataFrame,
    businesses: DataFrame,
    state: str,
    size_filter: int,
    support: int,
    chunks: int,
    output_path: str,
) -> DataFrame:
    """Extract one state's reviews, as CSV to ``pairs``, and mine their large baskets."""
    require_at_least(0, size_filter=size_filter)
    require_at_least(1, support=support, chunks=chunks)
    spark = reviews.sparkSession
    with scratch_scope(spark):
        review_pairs = reviews.select("user_id", "business_id")
        state_pairs = materialize(
            filter_reviews_by_business(
                review_pairs, get_businesses_in_state(businesses, state)
            )
        )

        def mine_and_write() -> DataFrame:
            filtered_pairs = large_baskets(
                as_pairs(state_pairs, "user_id", "business_id"), size_filter
            )
            return write_results(
                candidate_itemsets(filtered_pairs, support, chunks),
                output_path,
                TUPLE_STYLE,
            )

        itemsets, _ = run_concurrently(
            spark,
            mine_and_write,
            lambda: write_pairs_csv(state_pairs, child(output_path, "pairs")),
        )
    return itemsets


def write_results(
    candidates: DataFrame, output_path: str, style: ReportStyle
) -> DataFrame:
    """Overwrite the itemset table and report in ``output_path`` with the flagged ``candidates``."""
    spark = candidates.sparkSession
    table_path = child(output_path, "itemsets")
    with scratch_scope(spark):
        # Materialize before writing, so that a mining failure leaves the previous output intact.
        sections = materialize(to_sections(candidates))
        run_concurrently(
            spark,
            lambda: write_itemsets(sections, table_path),
            lambda: write_report(sections, child(output_path, "report"), style),
        )
    item_type = candidates.schema["itemset"].dataType.elementType
    return read_itemsets(spark, table_path, item_type.simpleString())


def _mine_pair_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    mine: Callable[[DataFrame], DataFrame],
    style: ReportStyle,
    case: int = USER_BASKETS,
) -> DataFrame:
    too_long = when(col("status") == "long", struct("file", "line")).alias("too_long")
    with scratch_scope(spark):
        # Read and parse the text once; each mining pass then reads only the columns it needs.
        classified = classify_lines(read_lines(spark, input_path))
        lines = materialize(classified.select(*PAIR_COLUMNS, too_long))
        pairs = as_pairs(lines, *_COLUMNS_BY_CASE[case])
        rejected = lines.select("too_long.*").filter(col("line").isNotNull())
        itemsets, _ = run_concurrently(
            spark,
            lambda: write_results(mine(pairs), output_path, style),
            lambda: rejected.write.parquet(
                child(output_path, "quarantine"), mode="overwrite"
            ),
        )
    return itemsets
