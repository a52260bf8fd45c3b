"""Tests that streams match batch results despite late data, duplicates, restarts and replays."""

import random
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote

import pytest

from cobasket.plans.limits import STORE_BUCKETS
from cobasket.sources.buckets import TableFolder
from cobasket.sources.text import stream_lines
from cobasket.streaming.extraction import StatePairStream
from cobasket.streaming.item_support import ItemSupportStream, WeeklySupportStream
from cobasket.streaming.itemsets import FrequentItemsetStream
from cobasket.streaming.pair_support import PairSupportStream
from cobasket.streaming.thresholds import LargeBasketStream, WatchlistAlertStream
from cobasket.streaming.trips import TripStream
from tests.support import brute_force
from tests.support.frames import (
    at_hour,
    frame,
    collect_as_dict,
    make_pairs,
    rows,
    settings,
    skewed_baskets,
    supports,
)

VISITS_SCHEMA = "basket string, item string, reviewed_at timestamp, loaded_at timestamp"
BASKETS = skewed_baskets()


@pytest.fixture(scope="module")
def visits():
    rng = random.Random(0)
    pairs = [(basket, item) for basket, items in BASKETS.items() for item in items]
    return [
        (*pair, at_hour(12 * rng.randrange(30)), at_hour(24 * rng.randrange(30)))
        for pair in rng.sample(pairs * 2, 2 * len(pairs))
    ]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def run_then_replay(job, stream_df):
    """Process available data, then replay the last batch to simulate a crash before its checkpoint commit."""
    job.start(stream_df).awaitTermination()
    commits_dir = Path(job.path) / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.start(stream_df).awaitTermination()
    assert (commits_dir / str(last_batch_id)).exists()


def feed_batches(job, records, schema=VISITS_SCHEMA):
    """Process the records in three batches, restarting the job for each and replaying the second."""
    input_dir = str(Path(job.path).with_name("inbox"))
    for batch_id in range(3):
        frame(job.spark, records[batch_id::3], schema).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
        stream_df = job.spark.readStream.schema(schema).parquet(input_dir)
        if batch_id == 1:
            run_then_replay(job, stream_df)
        else:
            job.start(stream_df).awaitTermination()
    return job.result()


def first_load_times(visits):
    latest_first = sorted(visits, key=lambda visit: visit[3], reverse=True)
    return {(basket, item): loaded_at for basket, item, _, loaded_at in latest_first}


def test_item_support(spark, output, visits):
    actual = collect_as_dict(
        feed_batches(ItemSupportStream(spark, output), visits), "item", "support"
    )
    assert actual == {
        item: len(users) for item, users in brute_force.transpose(BASKETS).items()
    }


def test_pair_support(spark, limits, output, visits):
    expected = brute_force.frequent(BASKETS, 3, max_size=2)
    assert rows(feed_batches(PairSupportStream(spark, output, 3), visits)) == Counter(
        (*pair, support) for pair, support in expected.items() if len(pair) == 2
    )


def test_items_are_paired_only_after_reaching_min_support(spark, output):
    job = PairSupportStream(spark, output, 10)
    large_baskets_df = spark.range(25_000).selectExpr(
        "string(id % 5) AS basket", "string(id DIV 5) AS item"
    )
    job.apply(large_baskets_df, 0)
    assert job.counts.log().isEmpty()

    next_batch_df = make_pairs(
        spark, {f"u{n}": ["1", "2", "3"][: 2 + (n > 1)] for n in range(6)}
    )
    job.apply(next_batch_df, 1)
    job.apply(next_batch_df, 1)
    assert rows(job.result()) == Counter([("1", "2", 11)])


def test_large_baskets(spark, output, visits):
    first_loaded_at = first_load_times(visits)
    times = {
        user: sorted(first_loaded_at[user, item] for item in set(BASKETS[user]))
        for user in BASKETS
    }
    assert rows(feed_batches(LargeBasketStream(spark, output, 3), visits)) == Counter(
        (user, len(load_times), load_times[3])
        for user, load_times in times.items()
        if len(load_times) > 3
    )


def test_watchlist_alerts(spark, output, visits):
    itemsets = [
        ["hot"],
        ["hot", "warm"],
        ["hot", "warm"],
        ["", "9", "hot"],
        ["i1", "warm"],
        ["?"],
    ]
    watchlist_df = frame(
        spark, enumerate(itemsets), "itemset_id long, itemset array<string>"
    )
    first_loaded_at = first_load_times(visits)

    def get_completion_times(itemset):
        users = brute_force.baskets_containing(BASKETS, itemset)
        return sorted(
            max(first_loaded_at[user, item] for item in itemset) for user in users
        )

    assert rows(
        feed_batches(WatchlistAlertStream(spark, output, watchlist_df, 5), visits)
    ) == Counter(
        (itemset_id, len(times), times[4])
        for itemset_id, times in enumerate(map(get_completion_times, itemsets))
        if len(times) >= 5
    )
    with pytest.raises(ValueError, match="other parameters"):
        WatchlistAlertStream(spark, output, watchlist_df.filter("itemset_id > 0"), 5)


def test_late_rows_extend_and_merge_trips(spark, output, visits):
    gap = timedelta(hours=48)
    actual = rows(feed_batches(TripStream(spark, output, gap), visits))
    assert actual == Counter(brute_force.trips(visits, gap))


def test_superseded_trips_are_removed_from_data_files(spark, output):
    job = TripStream(spark, output, timedelta(hours=48))
    for version, hours in enumerate([(0, 90), (45,)]):
        job.apply(
            frame(
                spark,
                [("u", "a", at_hour(hour), None) for hour in hours],
                VISITS_SCHEMA,
            ),
            version,
        )
    files = map(str, Path(output).rglob("*.parquet"))
    assert set(rows(spark.read.parquet(*files))) == {
        ("u", at_hour(0), at_hour(90), ("a",))
    }


@pytest.mark.parametrize("kind", ["large baskets", "alerts", "trips"])
def test_single_user_batch_skips_most_store_files(spark, monkeypatch, output, kind):
    watchlist_df = frame(
        spark, [(1, ["a", "b"])], "itemset_id long, itemset array<string>"
    )
    with settings(spark, {STORE_BUCKETS.setting: 16}):
        job = {
            "large baskets": lambda: LargeBasketStream(spark, output, 1),
            "alerts": lambda: WatchlistAlertStream(spark, output, watchlist_df, 1),
            "trips": lambda: TripStream(spark, output, timedelta(hours=48)),
        }[kind]()
    job.apply(
        frame(
            spark,
            [(f"u{n}", "a", at_hour(0), at_hour(0)) for n in range(400)],
            VISITS_SCHEMA,
        ),
        0,
    )
    stored_files = {path.as_uri() for path in Path(output).rglob("*.parquet")}
    opened_files = set()
    original_open = TableFolder._open

    def spy(*args):
        df = original_open(*args)
        opened_files.update(df.inputFiles())
        return df

    monkeypatch.setattr(TableFolder, "_open", spy)
    job.apply(frame(spark, [("u7", "b", at_hour(1), at_hour(1))], VISITS_SCHEMA), 1)
    assert (
        0 < len(opened_files & set(map(unquote, stored_files))) <= len(stored_files) / 8
    )


def test_weekly_support_stores_late_rows_separately(spark, output):
    # Hour 24 is Monday 00:00 UTC.
    on_time = [
        ("u", "a", 23, 191),
        ("u", "a", 24, 0),
        ("u", "a", 30, 31),
        ("v", "a", 24, 25),
    ]
    late = [("u", "b", 24, 193), ("u", "b", 24, 193), ("w", "a", 24, 900)]
    data = [
        (user, item, at_hour(reviewed), at_hour(loaded))
        for user, item, reviewed, loaded in on_time + late
    ]
    job = WeeklySupportStream(spark, output, timedelta(hours=168))
    first_week = date(2022, 12, 26)
    second_week = date(2023, 1, 2)
    assert rows(feed_batches(job, data)) == Counter(
        [(first_week, "a", 1, 0), (second_week, "a", 2, 1), (second_week, "b", 0, 2)]
    )
    assert rows(job.late.read().drop("version")) == Counter(data[len(on_time) :])


def test_state_pairs(spark, output):
    # Synthetic review lines, including one truncated record.
    review = '{"user_id": "", "business_id": "a"}'
    lines = [
        review,
        review,
        '{"business_id": "a"}',
        review.replace('"a"', '"b"'),
        review[:-1],
    ]
    listings = [("a", "NV"), ("a", "NV"), ("b", "nv")]
    businesses_df = frame(spark, listings, "business_id string, state string")
    job = StatePairStream(spark, output, businesses_df, "NV")
    pairs_df = feed_batches(job, list(enumerate(lines)), "line_id long, line string")
    assert rows(pairs_df) == Counter([(0, "", "a"), (1, "", "a")])
    assert rows(spark.read.parquet(job.pairs.path), *pairs_df.columns) == rows(pairs_df)
    assert rows(job.quarantine.read(), "line_id", "line") == Counter([(4, review[:-1])])


def test_frequent_itemsets_are_published_after_each_file(
    spark, tmp_path, output, visits
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = FrequentItemsetStream(spark, output, min_support=4, larger_than=2)
    valid_visits = []
    for batch_id in range(3):
        batch = visits[batch_id::3]
        lines = ["user_id,business_id", *(f"{user},{item}" for user, item, *_ in batch)]
        (input_dir / f"{batch_id}.csv").write_text("\n".join(lines), encoding="utf-8")
        run_then_replay(job, stream_lines(spark, input_dir))

        valid_visits += [visit for visit in batch if "," not in visit[1]]
        baskets = brute_force.group(valid_visits)
        large_baskets = {
            user: items for user, items in baskets.items() if len(items) > 2
        }
        assert supports(job.result()) == brute_force.frequent(large_baskets, 4)
    assert job.quarantine.read().count() == len(visits) - len(valid_visits) > 0
