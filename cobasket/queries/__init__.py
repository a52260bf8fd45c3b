"""Built-in queries over a review site's tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds one Parquet dataset per table, such as ``reviews.parquet``. Unless a query says
otherwise, a basket is one user's distinct businesses, rows missing either id are ignored, ids are
compared exactly, and an ``itemset`` column holds comma-separated ids in code point order.

Where a query can be expressed in SQL, a ``*_SQL`` constant next to it holds the DuckDB equivalent,
and the tests compare the two results.
"""
