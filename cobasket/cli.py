"""Command-line interface: one subcommand per file-based job, plus one for predefined queries."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cobasket.jobs import comparison, extraction, mining
from cobasket.queries.catalog import QUERIES, run_query
from cobasket.queries.common import table
from cobasket.session import cluster_session


def mine_state_reviews(
    spark: SparkSession,
    state: str,
    size_filter: int,
    support: int,
    chunks: int,
    data_dir: str,
    output_path: str,
) -> None:
    """Extract one state's reviews from the Parquet tables, and mine their large baskets."""
    reviews = table(spark, data_dir, "reviews")
    businesses = table(spark, data_dir, "businesses")
    mining.mine_state_reviews(
        reviews, businesses, state, size_filter, support, chunks, output_path
    )


# Each job takes the SparkSession first. Its other parameters map to the CLI arguments below.
_JOBS = (
    extraction.extract_state_pairs,
    mining.mine_baskets,
    mining.mine_two_pass,
    mining.mine_large_baskets,
    mining.mine_item_pruned,
    mining.mine_subset_pruned,
    mine_state_reviews,
    comparison.compare_reports,
    run_query,
)


def _min_int_type(minimum: int) -> Callable[[str], int]:
    def count(text: str) -> int:
        if int(text) < minimum:
            raise argparse.ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return count


_POSITIONAL = {
    "business_path": {"help": "JSON lines with business_id and state"},
    "review_path": {"help": "JSON lines with user_id and business_id"},
    "state": {"help": "the state to keep, spelled exactly, such as NV"},
    "case": {
        "type": int,
        "choices": (mining.USER_BASKETS, mining.BUSINESS_BASKETS),
        "metavar": "case",
        "help": "1: a basket is a user's businesses; 2: a business's users",
    },
    "size_filter": {
        "type": _min_int_type(0),
        "help": "mine only baskets with more items than this",
    },
    "support": {
        "type": _min_int_type(1),
        "help": "how many baskets make an itemset frequent",
    },
    "input_path": {"help": "a file, folder or glob of user_id,business_id lines"},
    "old_report": {"help": "the earlier report: a file, or the folder of its parts"},
    "new_report": {"help": "the later report, in either style"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "a folder with one Parquet dataset per table"},
    "output_path": {"help": "the folder to write to"},
}

_OPTIONAL = {
    "chunks": {
        "type": _min_int_type(1),
        "default": 2,
        "help": "candidates need support / chunks baskets (default: %(default)s)",
    },
    "rule": {
        "choices": mining.PRUNING_RULES,
        "default": "none",
        "help": "how candidates are pruned (default: %(default)s)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the ``job`` to run and that job's arguments."""
    parser = argparse.ArgumentParser(
        "cobasket", description="Market-basket analysis on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in _JOBS:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters:
            if parameter in _POSITIONAL:
                subparser.add_argument(parameter, **_POSITIONAL[parameter])
            elif parameter in _OPTIONAL:
                subparser.add_argument(f"--{parameter}", **_OPTIONAL[parameter])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    job(cluster_session(), **arguments)
