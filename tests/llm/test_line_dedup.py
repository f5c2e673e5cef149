"""Line dedup and its edit distance against plain loops. All typos are made up for the tests."""

import random
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from clickyard.llm import segment_join
from clickyard.llm.edit_distance import (
    MAX_EDITS,
    bounded_edit_distance,
    character_signature,
)
from clickyard.llm.line_dedup import dedup_lines
from tests.helpers import assert_same_rows, make_df, get_physical_plan, collect_rows
from tests.llm.corpus import edit_distance, random_text, with_typos

SCHEMA = "doc_id bigint, text string"


def reference_line_dedup(
    texts: dict[int, str], max_edits: int, min_length: int
) -> list[tuple]:
    def is_near_duplicate(line: str, other: str) -> bool:
        shorter_len, longer_len = sorted([len(line), len(other)])
        is_candidate = (
            shorter_len >= min_length and longer_len - shorter_len <= max_edits
        )
        return is_candidate and edit_distance(line, other) <= max_edits

    seen, results = set(), []
    for doc_id, text in sorted(texts.items()):
        output_lines, match_types = [], []
        for line in text.split("\n"):
            if line.strip(" \t\r"):
                has_near_match = line not in seen and any(
                    is_near_duplicate(line, other) for other in seen
                )
                match_types.append(
                    "exact" if line in seen else "near" if has_near_match else "new"
                )
                seen.add(line)
            if not line.strip(" \t\r") or match_types[-1] == "new":
                output_lines.append(line)
        counts = len(match_types), match_types.count("exact"), match_types.count("near")
        results.append((doc_id, "\n".join(output_lines), *counts))
    return results


def test_bounded_edit_distance_matches_levenshtein_up_to_limit(spark):
    rng = random.Random(6)
    short_strings = [
        "".join(chars) for size in range(5) for chars in product("a$", repeat=size)
    ]
    base_strings = [
        "".join(rng.choices("ab😀", k=rng.randint(0, 40))) for _ in range(800)
    ]
    edited_pairs = [
        (base, with_typos(rng, base, rng.randint(0, 6), "ab😀"))
        for base in base_strings
    ]
    pairs_df = make_df(
        spark,
        "a string, b string",
        [*product(short_strings, short_strings), *edited_pairs],
    )
    a = F.col("a")
    b = F.col("b")
    limits = range(MAX_EDITS + 1)
    hamming_distance = F.bit_count(
        character_signature(a).bitwiseXOR(character_signature(b))
    )
    distance_cols = (
        bounded_edit_distance(a, b, limit).alias(str(limit)) for limit in limits
    )
    for left, right, differing_bits, *actual in collect_rows(
        pairs_df.select(a, b, hamming_distance, *distance_cols)
    ):
        distance = edit_distance(left, right)
        assert actual == [min(distance, limit + 1) for limit in limits], (left, right)
        assert differing_bits <= 2 * distance


@pytest.mark.parametrize(
    ("max_edits", "min_length", "block_size"), [(2, 20, 256), (3, 1, 4)]
)
def test_removes_exact_and_near_duplicate_lines(
    spark, max_edits, min_length, block_size
):
    rng = random.Random(max_edits)
    lengths = [1, 3, 6, 19, 20, 21, 47, 48, 59, 60, 61, 63, 64, 72, 80]
    base_lines = [random_text(rng, 40)[:length] for length in lengths]
    lines = [
        with_typos(rng, base, rng.randint(0, 5))
        for base in base_lines
        for _ in range(14)
    ]
    lines += [f"Posted in the forum on day {rng.randrange(10**5)}" for _ in range(60)]
    lines += ["All rights reserved, as ever."] * 120 + ["", " \r"] * 10
    rng.shuffle(lines)
    texts = {
        doc_id: "\n".join(lines[n::40])
        for n, doc_id in enumerate(rng.sample(range(-9, 99), 40))
    }
    deduped_df = dedup_lines(
        make_df(spark, SCHEMA, texts.items()), max_edits, min_length, block_size
    )
    assert_same_rows(deduped_df, reference_line_dedup(texts, max_edits, min_length))
    assert not any(
        keyword in get_physical_plan(deduped_df)
        for keyword in ("Python", "Arrow", "Cartesian")
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_resegments_templated_lines_without_losing_matches(
    spark, monkeypatch, max_edits
):
    without_segment_spy = Mock(wraps=segment_join._without_segment)
    monkeypatch.setattr(segment_join, "_without_segment", without_segment_spy)
    rng = random.Random(21)
    ticket_ids = (
        "".join(rng.choices("0123é", k=rng.randint(5, 8))) for _ in range(300)
    )
    texts = {
        doc_id: f"Ticket no {ticket_id}" for doc_id, ticket_id in enumerate(ticket_ids)
    }
    docs = make_df(spark, SCHEMA, texts.items())
    deduped_df = dedup_lines(docs, max_edits, min_length=9, block_size=2)
    assert_same_rows(deduped_df, reference_line_dedup(texts, max_edits, 9))
    assert without_segment_spy.call_count >= 1


def test_handles_edge_case_rows_and_very_long_lines(spark, clashing_columns):
    long_line = random_text(random.Random(7), 30_000)
    cases = [
        ((1, None), (None, 0, 0, 0)),
        ((2, ""), ("", 0, 0, 0)),
        ((None, "first"), ("first", 1, 0, 0)),
        *[((3, f"first\n{long_line}\n"), (f"{long_line}\n", 2, 1, 0))] * 2,
        (
            (4, f"?{long_line}?\n??{long_line[:-9]}?\nfirst"),
            (f"??{long_line[:-9]}?", 3, 1, 1),
        ),
        ((4, "same id\nsame id"), ("same id", 2, 1, 0)),
    ]
    docs = make_df(spark, SCHEMA, [row for row, _ in cases]).withColumns(
        clashing_columns
    )
    passthrough_values = ["theirs"] * len(clashing_columns)
    expected = [
        (doc_id, text, *passthrough_values, *counts)
        for (doc_id, _), (text, *counts) in cases
    ]
    assert_same_rows(dedup_lines(docs), expected)
