"""Writing and reading feed lines. The broken lines here are made up for the tests."""

import math
import random
import struct
from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from clickyard.functions.events import EVENT_FIELDS
from clickyard.functions.lines import (
    format_line,
    format_price,
    parse_price,
    parse_time,
    split_line,
)
from clickyard.operators.feed import EVENT_SCHEMA, parse_valid_events, recover_events
from clickyard.plans import feed, feed_sql
from clickyard.sinks.quarantine import accepted_path
from clickyard.sources.tables import SHOP_EVENTS, read_parquet_or_empty
from clickyard.sources.text_feed import read_text_feed
from tests.awkward import INFINITY, NAN, DST_GAP_TIMESTAMP
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
)


def check_cases(spark, column_fn, cases: dict) -> None:
    input_df = make_df(spark, "text string", [(text,) for text in cases])
    assert_same_rows(input_df.select("text", column_fn(F.col("text"))), cases.items())


def test_split_line_strips_one_parenthesis_per_end_and_trailing_empty_fields(spark):
    cases = {
        "(a,b)": ["a", "b"],
        "a,b": ["a", "b"],
        "((a,b))": ["(a", "b)"],
        "(a,b,,,)": ["a", "b"],
        "(a,b),": ["a", "b)"],
        "(,,b)": ["", "", "b"],
        " (a,b) ": [" (a", "b) "],
        "(a,b)\n": ["a", "b)\n"],
        "(€,\U0001f600)": ["€", "\U0001f600"],
        ")(": [")("],
        **dict.fromkeys([None, "", "(", ")", "()", ",,,"]),
    }
    check_cases(spark, split_line, cases)


def test_parse_price_accepts_exactly_the_java_double_formats(spark):
    cases = {
        **dict.fromkeys(
            ["7.5", " 7.5\t", "+7.50", "7.5d", "7.5F", "75e-1", "0x1.ep2"], 7.5
        ),
        **{".5": 0.5, "5.": 5.0, "NaN": NAN, "-NaN": NAN, "-Infinity": -INFINITY},
        **{"1e999": INFINITY, "1e-999": 0.0},
        **dict.fromkeys(
            [None, "", " ", ".", "-", "4e", "inf", "nan", "infinity", "NaNd"]
        ),
        **dict.fromkeys(["7.5 ", "７", "1_000", "0x10", "7.5L", "7.5 EUR", "7.5dd"]),
    }
    check_cases(spark, parse_price, cases)


def test_parse_price_matches_jvm_on_random_strings(spark):
    rng = random.Random(1)
    tokens = [
        *"019.+-eEdfpxa \t\n",
        "0x",
        "0X.",
        "NaN",
        "Infinity",
        "inf",
        "\x00",
        "\x7f",
    ]
    texts = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20000)}
    jvm_price = F.try_reflect(
        F.lit("java.lang.Double"), F.lit("parseDouble"), "text"
    ).cast("double")
    comparison_df = make_df(spark, "text string", zip(texts)).select(
        "text", parse_price(F.col("text")).alias("ours"), jvm_price.alias("jvm")
    )
    assert comparison_df.filter("jvm IS NOT NULL").count() > 300
    assert comparison_df.filter("NOT ours <=> jvm").collect() == []


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    cases = {
        "2024-02-29 03:04:05": datetime(2024, 2, 29, 3, 4, 5),
        "2024-01-05 03:04:05.07": datetime(2024, 1, 5, 3, 4, 5, 70000),
        "2024-01-05 03:04:05.999999999": datetime(2024, 1, 5, 3, 4, 5, 999999),
        "2024-03-10 02:30:00.25": DST_GAP_TIMESTAMP,
        **dict.fromkeys(
            ["2023-02-29 03:04:05", "2024-01-05 24:00:00", "2024-01-05 23:59:60"]
        ),
        **dict.fromkeys(
            ["2024-01-05T03:04:05", "2024-01-05 03:04:05Z", "2024-01-05 03:04:05."]
        ),
        **dict.fromkeys(
            [" 2024-01-05 03:04:05", "2024-01-05 03:04:05\n", "2024-1-5 3:4:5"]
        ),
        **dict.fromkeys(["0000-01-01 00:00:00", "2024-01-05", "null", "", None]),
    }
    check_cases(spark, parse_time, cases)


def test_format_line_serializes_events(spark):
    events = [
        (datetime(2024, 1, 5, 3, 4, 50), "CId5", "Purchase", "PId7", 58.0),
        (datetime(2024, 1, 5, 3, 4, 5, 70999), " a", "", "x,y", 2.5e-4),
        (datetime(2024, 1, 5, 3, 4, 5, 999), "a", "b", "c", -0.0),
        (DST_GAP_TIMESTAMP, "a", "b", "c", 3e7),
        (None, None, None, None, None),
    ]
    events_df = make_df(
        spark, SHOP_EVENTS.schema, [(0, *event, None) for event in events]
    )
    assert [line for (line,) in events_df.select(format_line()).collect()] == [
        "(2024-01-05 03:04:50.0,CId5,Purchase,PId7,58.0)",
        "(2024-01-05 03:04:05.07, a,,x,y,2.5E-4)",
        "(2024-01-05 03:04:05.0,a,b,c,-0.0)",
        "(2024-03-10 02:30:00.25,a,b,c,3.0E7)",
        "(null,null,null,null,null)",
    ]


def test_format_price_uses_shortest_round_trip_digits(spark):
    rng = random.Random(2)
    random_doubles = (struct.unpack("d", rng.randbytes(8))[0] for _ in range(5000))
    prices = [price for price in random_doubles if math.isfinite(price)]
    prices += [10 ** rng.uniform(-5, 25) for _ in range(5000)] + [
        2.0**n for n in range(-80, 80)
    ]
    formatted_df = make_df(spark, "price double", zip(prices)).select(
        "*", format_price(F.col("price"))
    )
    assert [
        row
        for row in collect_rows(formatted_df)
        if Decimal(row[1]) != Decimal(repr(row[0]))
    ] == []


def test_published_feed_round_trips_to_source_events(spark, awkward_dir, tmp_path):
    published_df = feed.event_feed_publish(spark, awkward_dir, str(tmp_path))
    stored_df = read_text_feed(spark, f"{tmp_path}/feed")
    assert_same_rows(
        stored_df.select("line"), collect_rows(published_df.select("line"))
    )

    events_df = SHOP_EVENTS.read(spark, awkward_dir)
    outcomes_df = events_df.join(
        feed.feed_round_trip_check(spark, awkward_dir), "event_id"
    )
    intact_df = outcomes_df.filter("outcome = 'intact'").select(*EVENT_FIELDS)
    assert intact_df.count() > 500
    assert intact_df.exceptAll(
        parse_valid_events(stored_df).select(*EVENT_FIELDS)
    ).isEmpty()
    unsendable_rows = collect_rows(
        outcomes_df.filter("outcome = 'unsendable'").drop("outcome")
    )
    assert unsendable_rows
    assert_same_rows(spark.read.parquet(f"{tmp_path}/set_aside"), unsendable_rows)


def test_feed_quarantine_also_writes_valid_events(spark, awkward_dir, tmp_path):
    feed.feed_quarantine(spark, awkward_dir, str(tmp_path))
    accepted_df = read_parquet_or_empty(
        spark, accepted_path(str(tmp_path)), EVENT_SCHEMA
    )
    assert_matches_sql(accepted_df, feed_sql.VALID_EVENTS, awkward_dir)


def test_recovers_only_complete_unambiguous_records(spark):
    prefix = "(2024-01-05 03:04:05.0,CId5,Purchase,PId7,"
    cases = {
        f"{prefix}1.5){prefix}2,25){prefix}3.1": [
            (1, "framing", 1.5),
            (2, "decimal_comma", 2.25),
        ],
        f"({prefix}4.0))": [(1, "framing", 4.0)],
        f"{prefix}5.0), ": [(1, "framing", 5.0)],
        f"{prefix}6.0)": [],
        f"{prefix}7,8": [],
        f"{prefix}8,9.5)": [],
        f"{prefix}9.0 EUR)": [],
        "error in call(a,b,c,d,1), retrying": [],
    }
    recovered_df = recover_events(
        make_df(spark, "line_id bigint, line string", enumerate(cases))
    )
    expected = [
        (line_id, *record)
        for line_id, records in enumerate(cases.values())
        for record in records
    ]
    assert_same_rows(
        recovered_df.select("line_id", "record_no", "repair", "price"), expected
    )


def test_strict_gate_stops_at_first_invalid_line_per_connection(
    spark, awkward_dir, tmp_path
):
    feed.feed_strict_gate(spark, awkward_dir, str(tmp_path))
    no_prior_error_clause = """
        AND NOT EXISTS (
            SELECT 1 FROM parsed AS bad
            WHERE bad.reason IS NOT NULL AND bad.connection_id = parsed.connection_id
                  AND (bad.received_at, bad.line_id) < (parsed.received_at, parsed.line_id))"""
    stored_df = read_parquet_or_empty(spark, str(tmp_path), EVENT_SCHEMA)
    assert_matches_sql(
        stored_df, feed_sql.VALID_EVENTS + no_prior_error_clause, awkward_dir
    )


def test_parsing_splits_each_line_once_and_stays_in_one_stage(spark, shop_dir):
    plan = get_physical_plan(feed.feed_batch_parse(spark, shop_dir))
    assert plan.count("split(") == 1
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan
