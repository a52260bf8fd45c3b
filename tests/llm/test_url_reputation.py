"""Tests for URL parsing, rule matching and reputation smoothing over hosts, domains and suffixes."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cobasket.llm.queries import URL_RULES
from cobasket.llm.url_reputation import UrlRule, beta_lower_bound, classify_urls
from tests.support.frames import frame, collect_as_dict, rows

OUTCOMES_SCHEMA = "url string, bad boolean"


def make_pages(spark, pages):
    conflicting_columns = {
        name: lit("extra") for name in ("host", "path", "rule", "bad", "salt")
    }
    return frame(spark, pages, "page_id long, url string").withColumns(
        conflicting_columns
    )


def test_longest_matching_rule_takes_precedence(spark, tight_limits):
    cases = {
        None: ("", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "http://": ("", "", None, "allow"),
        "HTTP://É.Example.NET/En/?a=/en/": ("É.example.net", "/En/", "net/", "block"),
        "x://a.example.net/en/1#b?c": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://b.net/": ("example.net", "", None, "allow"),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "http://example.com/de/\n": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "://org/fr/" + "x" * 9000: ("org", "/fr/" + "x" * 9000, "org/fr/", "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
    }
    rules = [
        *URL_RULES,
        UrlRule("allow", "tie.test", "/"),
        UrlRule("block", "tie.test", "/"),
    ]
    pages = [*enumerate(cases), *[(None, "http://tie.test/")] * 20]
    classified_df = classify_urls(
        make_pages(spark, pages), frame(spark, [], OUTCOMES_SCHEMA), rules
    )
    assert rows(
        classified_df, "page_id", "host", "path", "rule", "verdict", "bad_rate"
    ) == Counter((page_id, *cases[url], 0.5) for page_id, url in pages)


def test_host_rates_are_smoothed_with_domain_and_suffix_priors(spark):
    # Synthetic hosts mapped to their (bad, good) page counts.
    label_counts = {f"h{n}.shop{n % 10}.co.uk": (n % 3, 20) for n in range(40)}
    label_counts |= {f"h{n}.farm.co.uk": (19, 1) for n in range(6)}
    label_counts |= {f"www.win{n}.invalid": (18, 2) for n in range(12)}
    label_counts |= {"unlucky.shop1.co.uk": (1, 0), "huge.shop2.co.uk": (3000, 100)}
    outcomes = [
        (f"http://{host}/", i < n_bad)
        for host, (n_bad, n_good) in label_counts.items()
        for i in range(n_bad + n_good)
    ]
    outcomes += [(None, True), ("http://h1.shop1.co.uk/", None)] * 50
    expected = {
        "h1.shop1.co.uk": ("shop1.co.uk", 21, "allow"),
        "unlucky.shop1.co.uk": ("shop1.co.uk", 1, "allow"),
        "user@huge.shop2.co.uk:8080": ("shop2.co.uk", 3100, "block"),
        "new.shop2.co.uk": ("shop2.co.uk", 0, "allow"),
        "h1.farm.co.uk": ("farm.co.uk", 20, "block"),
        "10.0.0.1": ("10.0.0.1", 0, "allow"),
    }
    hosts = [*expected, "new.farm.co.uk", "new.co.uk", "new.invalid"]
    pages_df = make_pages(spark, enumerate(f"http://{host}/" for host in hosts))
    classified_df = classify_urls(pages_df, frame(spark, outcomes, OUTCOMES_SCHEMA))
    actual = collect_as_dict(
        classified_df, "host", "domain", "n_labelled", "verdict", "bad_rate"
    )
    assert {host: actual[host][:3] for host in expected} == expected
    bad_rates = {host: values[3] for host, values in actual.items()}
    assert bad_rates["new.farm.co.uk"] > 0.5 > bad_rates["new.shop2.co.uk"]
    assert bad_rates["new.invalid"] > 0.7 and bad_rates["new.co.uk"] < 0.3


def test_beta_lower_bound_approximates_true_quantile(spark):
    rng = np.random.default_rng(0)
    cases = [(0.9, 5.0), (0.5, 10.0), (0.1, 200.0), (1.0, 30.0)]
    lower_bound = beta_lower_bound(col("mean"), col("weight"), 0.95)
    bounds_df = frame(spark, cases, "mean double, weight double").withColumn(
        "low", lower_bound
    )
    for mean, weight, actual in bounds_df.collect():
        samples = rng.beta(mean * weight + 0.5, (1 - mean) * weight + 0.5, 200_000)
        assert actual == pytest.approx(np.quantile(samples, 0.05), abs=0.01)
