"""DataFrame-to-DataFrame operators.

Most take *pairs*: a DataFrame with the non-null columns ``basket`` and ``item``, in which
duplicate rows are ignored (see :func:`cobasket.operators.baskets.as_pairs`). Most return
*itemsets*: ``k``, ``itemset`` (a sorted array of ``k`` items) and ``support``.
"""
