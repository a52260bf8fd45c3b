"""Column expressions for itemsets, which are sorted arrays of distinct, non-null items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    concat,
    lit,
    sort_array,
    when,
)


def to_itemset(values: Column | str) -> Column:
    """Drop nulls and duplicates from an array and sort it (strings in code point order)."""
    return sort_array(array_distinct(array_compact(values)))


def _join_items(itemset: Column | str, separator: str) -> Column:
    column = col(itemset) if isinstance(itemset, str) else itemset
    return array_join(column.cast("array<string>"), separator)


def join_with_commas(itemset: Column | str) -> Column:
    """Format an itemset as ``a,b``."""
    return _join_items(itemset, ",")


def _quote_items(itemset: Column | str) -> Column:
    return concat(lit("'"), _join_items(itemset, "', '"), lit("'"))


def tuple_entry(itemset: Column | str) -> Column:
    """Format an itemset as ``('a')`` or ``('a', 'b')``. Items are not escaped."""
    return concat(lit("("), _quote_items(itemset), lit(")"))


def list_entry(itemset: Column | str) -> Column:
    """Format an itemset as ``'a'`` or ``('a', 'b')``. Items are not escaped."""
    return when(F.size(itemset) == 1, _quote_items(itemset)).otherwise(
        tuple_entry(itemset)
    )


def count_combinations(size: Column, k: int) -> Column:
    """Return the number of ``k``-itemsets in a basket of ``size`` items, as an exact decimal."""
    combinations = lit(1).cast("decimal(38,0)")
    for i in range(k):
        combinations = (combinations * (size - i) / (i + 1)).cast("decimal(38,0)")
    return combinations


def jaccard(intersection_size: Column, size_a: Column, size_b: Column) -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    return intersection_size / (size_a + size_b - intersection_size)
