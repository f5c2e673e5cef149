"""Small multi-file test tables covering ties, nulls, boundary values and skewed keys.

All rows are synthetic, including the malformed lines and payloads.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from clickyard.sources import tables
from tests.helpers import append_to_table

NAN, INFINITY = float("nan"), float("inf")
LEAST, GREATEST = -(2**63), 2**63 - 1
MIB = 1 << 20

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 250000)

EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(1970, 1, 1),
    datetime(2024, 1, 1),
    datetime(2024, 1, 11),
    datetime(2024, 1, 16),
    datetime(2024, 1, 31, 23, 59, 59),
    datetime(2024, 1, 31, 23, 59, 59, 1),
    DST_GAP_TIMESTAMP,
    datetime(9999, 12, 31, 23, 59, 59, 999997),
]
EDGE_CASE_CUSTOMERS = [
    *(
        None,
        "",
        "null",
        "CId",
        "CId0",
        "CId007",
        "CId7",
        "CId7\n",
        " CId7",
        "cid7",
        "CId-7",
    ),
    *("gäst", "CId１７", "CId" + "9" * 18, "CId" + "9" * 19, f"CId{17 + 20 * 2**55}"),
]
EDGE_CASE_EVENT_TYPES = [None, "", "purchase", "Purchase ", "Añadir", "other"]
EDGE_CASE_PRODUCTS = [
    None,
    "",
    "PId0",
    "PId01",
    "PId10000",
    "PId10001",
    "PId1,2",
    "PId\r1",
    "(PId1)",
]
EDGE_CASE_PRICES = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -1.5,
    100.0,
    1e-3,
    9.99e-4,
    1e7,
    2e23,
    2.0**-44,
]
EDGE_CASE_LINES = [
    *(
        None,
        "",
        "()",
        "(",
        ")",
        ",,,,",
        "PING",
        "(a,b,c,d)",
        "(a,b,c,d,)",
        "(a,b,c,d,1,2)",
    ),
    *(",,,,1", "((a,b,c,d,1))", "(a,b,c,d,1),", "(a,b,c,d,1,,)", "(ä,ö,ü,€,1)"),
    *(
        "(a,b,c,d,1)\n",
        "(2024-01-01 00:00:00.0,b,c,d,-2,5E-4)",
        "(2024-01-01 00:00:00,b,c,d,1) ",
    ),
    "(2024-01-01 00:00:01,b,c,d,1.5)(2024-01-01 00:00:02,b,c,d,2,5)(2024-01-01 00:00:03,b,c,d,3",
    *(
        "a,b,c,d,inf",
        "a,b,c,d,nan",
        "a,b,c,d,-Infinity",
        "a,b,c,d,NaN",
        "a,b,c,d, 7.5d\t",
    ),
    *("a,b,c,d,0x1.8p1", "a,b,c,d,1 ", "a,b,c,d,１", "x" * 30000),
    *(
        "2024-02-30 00:00:00,b,c,d,1",
        "2024-01-01 24:00:00,b,c,d,1",
        "2024-01-01T00:00:00,b,c,d,1",
    ),
    *(
        "2024-03-10 02:30:00.123456789,b,Purchase,d,1",
        "2024-01-01 00:00:00.1234567890,b,c,d,1",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        2**31 - 1,
        2**31,
        -(2**31),
        -(2**31) - 1,
        GREATEST,
        GREATEST + 1,
        LEAST,
        LEAST - 1,
    ),
    *("12.5", '"12"', f'"{2**70}"', "true", "null", "[1]", '{"number":1}'),
]
EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " \n",
        "{}",
        "[]",
        "null",
        "7",
        '"ok"',
        '[{"foo":"a","number":1}]',
        '{"foo":"a"',
    ),
    *(
        '{"number":1,"foo":{"a":tru}}',
        '{"Number":1,"FOO":"a"}',
        '{"ratio":0.5,"":true}',
    ),
    *('{"foo":{"a":[1,"é"]},"a.b":null}', '{"foo":7,"ratio":1}'),
    '{"foo":" a\\n\\u00e9","n\\u0075mber":5}',
]
EDGE_CASE_PATHS = [
    *(
        "top",
        "/root_file",
        "//double//slash",
        "/ends/in/",
        "/é/ü/z",
        "/é/\U0001f600",
        "/é/￮",
    ),
    *("_temporary/0/part", "/named/_temporary", "/not/my_temporary/_SUCCESS"),
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        tables.FEED_LINES: feed_lines(rng),
        tables.SHOP_EVENTS: shop_events(rng),
        tables.ID_RECORDS: id_records(rng),
        tables.JSON_MESSAGES: json_messages(rng),
        tables.FILE_LISTING: file_listing(rng),
        tables.SINK_LOG: sink_log(rng),
        tables.STREAM_RUNS: stream_runs(rng),
    }
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        for file_index in range(3):
            append_to_table(data_dir, table, rows[file_index::3])
    return str(data_dir)


def feed_lines(rng: random.Random) -> list[tuple]:
    texts = [
        f"({_random_timestamp(rng)},CId{rng.randrange(9)},{rng.choice(['Purchase', 'PageView'])},PId1,1.5)"
        for _ in range(300)
    ]
    return [
        (
            line_id,
            _maybe_edge_case(rng, rng.randrange(30), [0], 0.35),
            _random_timestamp(rng),
            text,
        )
        for line_id, text in enumerate(texts + EDGE_CASE_LINES * 2, start=-5)
    ]


def shop_events(rng: random.Random) -> list[tuple]:
    event_types = ["AddToCart", "Purchase", "PageView", "RemoveFromCart"]
    events = [
        (
            event_id,
            _maybe_edge_case(rng, _random_timestamp(rng), [None]),
            _maybe_edge_case(
                rng,
                rng.choice(["CId17", f"CId{rng.randrange(400)}"]),
                EDGE_CASE_CUSTOMERS,
                0.2,
            ),
            _maybe_edge_case(rng, rng.choice(event_types), EDGE_CASE_EVENT_TYPES),
            _maybe_edge_case(rng, f"PId{rng.randrange(1, 6)}", EDGE_CASE_PRODUCTS),
            _maybe_edge_case(
                rng, rng.choice([2.0, rng.uniform(0, 100)]), EDGE_CASE_PRICES, 0.2
            ),
            _random_timestamp(rng),
        )
        for event_id in [LEAST, GREATEST, *range(-20, 500)]
    ]
    event_time = datetime(2024, 1, 11)
    logged_at = datetime(2024, 1, 24)
    duplicate_event = (999, event_time, "CId5", "Purchase", "PId5", 5.0, logged_at)
    return events + rng.sample(events, 40) + [duplicate_event] * 280


def id_records(rng: random.Random) -> list[tuple]:
    ids_by_slice = {
        7: range(0, 400, 2),
        3: range(101, 121, 2),
        -1: range(301, 451, 10),
        9: range(440, 470, 4),
        4: range(469, 480),
        5: [480],
        1: range(-90, -3),
        2: [LEAST, LEAST + 1],
        0: [GREATEST - 2, GREATEST],
        **{
            100 + n: range(2**32 + 7 * n, 2**32 + 7 * n + rng.randint(1, 7))
            for n in range(40)
        },
    }
    notes = [None, "", " padded ", "née", "word"]
    return [
        (n, slice_id, rng.choice(notes))
        for slice_id, ids in ids_by_slice.items()
        for n in ids
    ]


def json_messages(rng: random.Random) -> list[tuple]:
    numbers = [rng.randint(-(2**33), 2**33) for _ in range(150)] + EDGE_CASE_NUMBERS * 3
    payloads = [
        f'{{"number": {number}, "foo": "word"}}' for number in numbers
    ] + EDGE_CASE_PAYLOADS * 2
    producers = [None, "", "hot", "hot", "HOT", " hot"]
    return [
        (n, rng.choice(producers), _random_timestamp(rng), text)
        for n, text in enumerate(payloads)
    ]


def file_listing(rng: random.Random) -> list[tuple]:
    file_names = ["_SUCCESS", ".part-1.crc", *(f"part-{n}" for n in range(12))]
    directories = [
        "/lake/a",
        "/lake/a/day=1",
        "/lake/a/day=1/k=a%20b",
        "/lake/a b/_temporary/0",
        "rel",
    ]
    paths = [f"{directory}/{name}" for directory in directories for name in file_names]
    paths += (
        [f"/lake/hot/part-{n}" for n in range(90)]
        + ["/lake/bare/_SUCCESS"]
        + EDGE_CASE_PATHS
    )
    edge_case_sizes = [None, -1, 0, 0, 1, 64 * MIB, 64 * MIB, 128 * MIB - 1, 128 * MIB]
    return [
        (
            path,
            path[:9],
            _maybe_edge_case(rng, rng.randrange(50 * MIB), edge_case_sizes, 0.5),
            _maybe_edge_case(rng, _random_timestamp(rng), [None], 0.3),
        )
        for path in paths
    ]


def stream_runs(rng: random.Random) -> list[tuple]:
    engines = ["micro_batch", "per_record", "Per_Record"]
    return [
        (
            run_id,
            engines[run_id % 3],
            _random_timestamp(rng),
            _maybe_edge_case(rng, _random_timestamp(rng), [None], 0.3),
        )
        for run_id in range(14)
    ]


def sink_log(rng: random.Random) -> list[tuple]:
    edge_case_durations = [
        None,
        NAN,
        INFINITY,
        -INFINITY,
        -5.0,
        0.0,
        0.25,
        59999.0,
        60000.0,
    ]
    rows = [
        (
            rng.randrange(-10, 380),
            rng.randrange(1, 16),
            _maybe_edge_case(
                rng, float(rng.randrange(8) * 90000), edge_case_durations, 0.2
            ),
        )
        for _ in range(900)
    ]
    return rows + [(3, 3, 3.0)] * 450


def _random_timestamp(rng: random.Random) -> datetime:
    """Sample a timestamp from a small set of values so that ties are common."""
    offset = timedelta(
        days=rng.randrange(0, 31, 6), seconds=rng.choice([0, 20, 60, 3600, 3601])
    )
    return _maybe_edge_case(
        rng, datetime(2024, 1, 1, 12) + offset, EDGE_CASE_TIMESTAMPS
    )


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.1
):
    return rng.choice(edge_cases) if rng.random() < probability else default
