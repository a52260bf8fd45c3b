"""Fixtures providing small datasets for the query and pipeline tests."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import review_site


@pytest.fixture(scope="session")
def corpus_tables() -> dict[str, pa.Table]:
    # The token is a dummy value, not a real credential.
    texts = [text for _, text in edge_case_rows()] + [
        f"é token: '{'ab12' * 8}' under the MIT License"
    ]
    ids = list(range(len(texts)))
    urls = [
        None,
        "no scheme",
        "http://a.example.net/en/3/",
        "https://B.example.com/de/4.html?x",
    ]
    return {
        "documents": pa.table(
            {
                "doc_id": ids,
                "text": texts,
                "lang": ["en" if doc_id % 2 else None for doc_id in ids],
                "source": ["web" if doc_id % 3 else None for doc_id in ids],
                "n_chars": [None if text is None else len(text) for text in texts],
            }
        ),
        "benchmark": pa.table(
            {"item_id": [1, 2], "text": [generate_text(7, 90)[:200], None]}
        ),
        "pages": pa.table({"page_id": ids[:5], "url": [*urls, "http://other.net/5"]}),
        "labels": pa.table(
            {"doc_id": [3, 4, 5], "quality": [1, 0, None], "toxic": [0, None, 0]}
        ),
    }


@pytest.fixture(scope="session")
def corpus_dir(corpus_tables, tmp_path_factory) -> str:
    return review_site.write(corpus_tables, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def empty_corpus_dir(corpus_tables, tmp_path_factory) -> str:
    empty_tables = {name: table.slice(0, 0) for name, table in corpus_tables.items()}
    return review_site.write(empty_tables, tmp_path_factory.mktemp("empty-corpus"))
