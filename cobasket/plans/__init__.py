"""Spark plan helpers: lineage truncation, partition sizing, row numbering and skew handling."""
