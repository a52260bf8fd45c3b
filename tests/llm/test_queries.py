"""Tests for query output columns, parity with reference SQL where available, and empty tables."""

import pytest

from cobasket.llm import queries, sql
from tests.support.duck import assert_matches_sql
from tests.support.frames import collect_as_dict

# Maps each query to its reference SQL and the number of leading columns that the SQL covers.
STATEMENTS = {
    queries.language_model_scores: (sql.UNIGRAM_SCORES_SQL, 6),
    queries.url_verdicts: (sql.URL_RULES_SQL, 4),
    queries.quality_ledger: (sql.QUALITY_MEASUREMENTS_SQL, 7),
    queries.substring_dedup: (sql.SUBSTRING_DEDUP_SQL, 4),
    queries.license_labels: (sql.LICENSE_PHRASES_SQL, 6),
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, corpus_dir, given_dirs, query):
    reference_sql, n_columns = STATEMENTS[query]

    def select_leading_columns(*args):
        result_df = query(*args)
        return result_df.select(result_df.columns[:n_columns])

    assert (
        min(
            assert_matches_sql(
                spark, select_leading_columns, reference_sql, corpus_dir, *given_dirs
            )
        )
        > 0
    )


def test_fingerprints_have_sixteen_hex_digits(spark, corpus_dir):
    fingerprints = collect_as_dict(
        queries.simhash_groups(spark, corpus_dir), "doc_id", "fingerprint"
    )
    assert fingerprints[0] == "0" * 16
    assert all(
        f"{abs(int(digits, 16)):016x}" == digits for digits in fingerprints.values()
    )
