"""The q-gram filter against aligning everything. Items and typos are made up for the tests."""

import random
import re

import pytest

from clickyard.llm import qgram_filter
from clickyard.llm.decontamination import drop_contaminated, with_benchmark_matches
from clickyard.llm.qgram_filter import MatchRule, QGramIndex
from tests.helpers import assert_same_rows, make_df, get_physical_plan, collect_rows
from tests.llm.corpus import edit_distance, random_text, with_typos

RULES = [MatchRule(20, 3, 3, 9), MatchRule(24, 4, 4, 14), MatchRule(9, 0, 9, 9)]


def brute_force_matches(
    texts: list[str], items: list[str], rule: MatchRule
) -> list[tuple]:
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    matches = []
    for text_index, text in enumerate(map(normalize, texts)):
        for item_index, item in enumerate(map(normalize, items)):
            size = min(len(item), rule.passage)
            passages = {
                item[start : start + size] for start in range(len(item) - size + 1)
            }
            distance = min(
                edit_distance(passage, text, anywhere=True) for passage in passages
            )
            if (
                size >= rule.shortest_item
                and distance <= size * rule.edits // rule.passage
            ):
                matches.append((text_index, item_index, distance))
    return matches


@pytest.mark.parametrize("hits_at_once", [50, 1 << 20])
@pytest.mark.parametrize("rule", RULES)
def test_qgram_filter_matches_brute_force(monkeypatch, rule, hits_at_once):
    monkeypatch.setattr(qgram_filter, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(rule.passage + hits_at_once)
    items = [random_text(rng, 20)[:size] for size in (0, 5, 14, 20, 25, 32)] + [
        "ab" * 14,
        "a" * 26,
    ]
    texts = ["", "?!", "ab" * 40]
    for item in items * 9:
        edited_item = with_typos(rng, item[rng.randint(0, 4) :], rng.randint(0, 7))
        texts.append(
            random_text(rng, rng.randint(0, 2))
            + edited_item
            + random_text(rng, rng.randint(0, 1))
        )
    index = QGramIndex([item.encode() for item in items], rule)
    expected = brute_force_matches(texts, items, rule)
    assert (
        len(expected) > 10
        and index.matches([text.encode() for text in texts]) == expected
    )


@pytest.mark.parametrize("block_bytes", [700, 4 << 20])
def test_detects_and_drops_exact_fuzzy_and_partial_matches(
    spark, clashing_columns, block_bytes
):
    rng = random.Random(8)
    items = [random_text(rng, 50) for _ in range(4)]
    edge_case_items = [(0, items[0]), (7, None), (8, ""), (None, "Yes")]
    benchmark_df = make_df(
        spark, "item_id int, text string", [*enumerate(items), *edge_case_items]
    )
    edited_item = re.sub("(.{19}).", r"\1x", items[2])
    cases = [
        (f"{random_text(rng, 300_000)} {items[0]}", [(0, 0)]),
        (items[1].replace(" ", ",\n ").replace("k", "K") + items[3], [(1, 0), (3, 0)]),
        (f"{random_text(rng, 9)} {edited_item}", [(2, 4)]),
        *[(items[3][100:185], [(3, 0)])] * 2,
        *((fragment, []) for fragment in (items[3][:60], items[3][60:120])),
        *((text, []) for text in (random_text(rng, 999), "Yes", "", None)),
    ]
    docs = make_df(spark, "text string", [(text,) for text, _ in cases]).withColumns(
        clashing_columns
    )
    annotated_df = with_benchmark_matches(docs, benchmark_df, block_bytes=block_bytes)
    actual = collect_rows(annotated_df.select("text", "matches"))
    assert {
        text: [tuple(m.values()) for m in matches] for text, matches in actual
    } == dict(cases)

    clean_df = drop_contaminated(docs, benchmark_df, block_bytes=block_bytes)
    assert "Exchange" not in get_physical_plan(clean_df)
    assert_same_rows(
        clean_df, [row for row in collect_rows(docs) if not dict(cases)[row[0]]]
    )


def test_rejects_q_too_large_for_qgram_lemma():
    with pytest.raises(ValueError, match="smaller q"):
        MatchRule(passage=80, edits=8, q=10)
