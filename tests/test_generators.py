"""Tests that synthetic feeds follow the expected distributions and are reproducible."""

import math
import time
from collections import Counter
from datetime import datetime
from itertools import combinations, product

import pytest

from clickyard.functions.events import EVENT_FIELDS, EVENT_TYPES, FEED_END, FEED_START
from clickyard.operators.events import with_violations
from clickyard.operators.feed import parse_valid_events
from clickyard.plans import feed
from clickyard.session import session_settings
from clickyard.sources import fitted
from clickyard.sources.synthetic import generate_uniform_events
from clickyard.sources.tables import SHOP_EVENTS
from clickyard.sources.text_feed import read_text_feed
from clickyard.streaming.generator import start_generator
from clickyard.streaming.ingest import ingest_feed, read_events
from tests.helpers import assert_count_near, assert_same_rows, collect_rows, run_sql

TRAINING_EVENTS = """
SELECT DISTINCT event_id, ts, customer_id, event_type, product_id, price FROM shop_events
WHERE date_trunc('month', ts) = '2024-01-01' AND price >= 0 AND price < 100
      AND (customer_id || event_type || product_id) IS NOT NULL
"""


def count_profile_classes(events: list[tuple]) -> Counter:
    return Counter(
        label
        for _, ts, customer_id, event_type, product_id, price in events
        for label in enumerate(
            [customer_id, product_id, ts.date(), ts.hour, (event_type, price // 10)]
        )
    )


def test_uniform_fields_are_valid_uniform_and_independent(spark):
    count = 50_000
    events = generate_uniform_events(spark, count, seed=5)
    assert with_violations(events).filter("size(violations) > 0").isEmpty()
    binned_rows = [
        (
            event_no * 10 // count,
            (ts - FEED_START) * 10 // (FEED_END - FEED_START),
            (int(customer_id[3:]) - 1) // 10,
            EVENT_TYPES.index(event_type),
            (int(product_id[3:]) - 1) // 1000,
            int(price // 10),
        )
        for event_no, ts, customer_id, event_type, product_id, price in collect_rows(
            events
        )
    ]
    num_bins = [10, 10, 10, 4, 10, 10]
    for columns in [*combinations(range(6), 1), *combinations(range(6), 2)]:
        observed_counts = Counter(
            tuple(row[column] for column in columns) for row in binned_rows
        )
        for cell in product(*(range(num_bins[column]) for column in columns)):
            assert_count_near(
                observed_counts[cell],
                count / math.prod(num_bins[column] for column in columns),
            )


def test_uniform_rows_depend_on_seed_but_not_partitioning(spark):
    baseline = collect_rows(generate_uniform_events(spark, 500, seed=1, partitions=1))
    assert (
        collect_rows(generate_uniform_events(spark, 500, seed=1, partitions=7))
        == baseline
    )
    assert not set(collect_rows(generate_uniform_events(spark, 500, seed=2))) & set(
        baseline
    )


def test_time_range_is_inclusive(spark):
    start = datetime(2030, 5, 1)
    end = datetime(2030, 5, 1, 0, 0, 0, 2000)
    events = generate_uniform_events(spark, 300, start, end, max_price=0.5).toArrow()
    assert {ts.microsecond for ts in events["ts"].to_pylist()} == {0, 1000, 2000}
    assert 0.45 < max(events["price"].to_pylist()) < 0.5
    with pytest.raises(ValueError):
        generate_uniform_events(spark, 1, start=end, end=start)


def test_generated_text_parses_back_to_the_same_events(spark, data_dir, tmp_path):
    events = feed.event_feed_generate(spark, data_dir, str(tmp_path))
    count = SHOP_EVENTS.read(spark, data_dir).count()
    assert_same_rows(events.select("event_no"), zip(range(count)))
    parsed = parse_valid_events(read_text_feed(spark, str(tmp_path))).select(
        *EVENT_FIELDS
    )
    assert sorted(collect_rows(parsed)) == sorted(collect_rows(events.drop("event_no")))


def test_rate_limited_feed_resumes_after_restart_and_can_be_ingested(spark, tmp_path):
    feed_path = f"{tmp_path}/feed"
    output_path = f"{tmp_path}/events"
    for _ in range(2):
        query = start_generator(
            spark, feed_path, count=50, every="50 milliseconds", seed=9
        )
        deadline = time.monotonic() + 60
        while len(query.recentProgress) < 2 and time.monotonic() < deadline:
            query.awaitTermination(0.1)
        query.stop()
    ingest_feed(spark, feed_path, output_path, text=True).awaitTermination()
    ingested = read_events(spark, output_path).select(*EVENT_FIELDS)
    count = ingested.count()
    assert count >= 200 and count % 50 == 0
    assert_same_rows(
        ingested,
        collect_rows(generate_uniform_events(spark, count, seed=9).drop("event_no")),
    )


def test_fitted_events_are_new_but_match_training_distribution(spark, data_dir):
    train_rows = collect_rows(run_sql(TRAINING_EVENTS, data_dir))
    generated = collect_rows(feed.fitted_feed_generate(spark, data_dir))
    assert sorted(row[0] for row in generated) == list(range(len(train_rows)))
    assert all(row[1].microsecond % 1000 == 0 for row in generated)

    expected_counts = count_profile_classes(train_rows)
    observed_counts = count_profile_classes(generated)
    assert set(observed_counts) <= set(expected_counts)
    for label, count in expected_counts.items():
        assert_count_near(observed_counts[label], count)
    assert (
        len({row[1:3] for row in generated} & {row[1:3] for row in train_rows})
        <= len(generated) // 100
    )


def test_fitted_events_depend_only_on_the_profile_and_the_seed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    baseline = collect_rows(feed.fitted_feed_generate(spark, awkward_dir, seed=3))
    monkeypatch.setattr(fitted, "_MIN_BLOCKS", 5)
    monkeypatch.setattr(fitted, "_BLOCKS_PER_CHUNK", 3)
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        fitted.save_profile(
            SHOP_EVENTS.read(spark, awkward_dir).repartition(5), str(tmp_path)
        )
        assert_same_rows(
            fitted.events_from_profile(spark, str(tmp_path), seed=3), baseline
        )
    reseeded = collect_rows(
        fitted.events_from_profile(spark, str(tmp_path), count=2000, seed=4)
    )
    assert len(reseeded) == 2000 and not set(reseeded) & set(baseline)
