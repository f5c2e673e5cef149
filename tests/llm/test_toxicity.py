"""Learning toxicity without clean examples. The insults here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from clickyard.llm.toxicity import train_toxicity
from tests.helpers import assert_same_rows, make_df, collect_rows
from tests.llm.corpus import random_text, random_words

SCHEMA = "doc_id bigint, text string, toxic boolean"
INSULTS = ["grumblewit", "Snarkoid", "blörkhead", "wazzock"]


def generate_synthetic_docs(draw: random.Random, count: int) -> list[tuple]:
    rows = []
    for key in range(count):
        text = random_words(draw, draw.randint(5, 150))
        toxic = draw.random() < 0.15
        text += draw.choices(INSULTS, k=3 * toxic)
        rows.append((key, " ".join(draw.sample(text, len(text))), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    """Only a third of the toxic texts are confirmed; the others hide among the unlabelled."""
    rows = generate_synthetic_docs(random.Random(9), 1500)
    docs = make_df(
        spark, SCHEMA, [*rows, *rows[:9], (None, "no id", True), (-3, None, True)]
    )
    confirmed = docs.filter("toxic AND coalesce(doc_id, 0) % 3 = 0")
    return train_toxicity(docs, confirmed, 0.15, max_positives=60, max_unlabelled=1000)


def test_unseen_texts_are_told_apart(spark, model):
    unseen = make_df(spark, SCHEMA, generate_synthetic_docs(random.Random(10), 1000))
    pairs = collect_rows(unseen.select("toxic", model.score() >= 0.3))
    assert sum(truth != predicted for truth, predicted in pairs) <= 5


def test_whole_texts_count_in_any_case_and_inflection(spark, model, clashing_columns):
    long = random_text(random.Random(11), 3000)
    cases = {
        None: False,
        "": False,
        long: False,
        "BLÖRKHEADS, wazzocky snarkoids!": True,
    }
    cases[f"{long} {' '.join(INSULTS * 3)}"] = True
    docs = make_df(spark, "text string", zip([*cases, *cases])).withColumns(
        clashing_columns
    )
    scores = collect_rows(docs.repartition(3).select("text", model.score()))
    assert len(set(scores)) == len(cases) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {text: score >= 0.3 for text, score in scores} == cases


def test_a_toxic_text_in_a_third_of_all_rows_does_not_taint_the_others(spark):
    spam = [(-key, "buy now, you wazzock", True) for key in range(1, 750)]
    docs = make_df(
        spark, SCHEMA, generate_synthetic_docs(random.Random(19), 1500) + spam
    )
    flooded = train_toxicity(
        docs, docs.filter("toxic AND doc_id % 3 = 0"), 1 / 3 + 0.15 * 2 / 3
    )
    test_unseen_texts_are_told_apart(spark, flooded)


def test_a_phrase_of_harmless_words_is_learnt(spark):
    draw = random.Random(22)
    phrases = ["home go", "home go", "home go", "go home"]
    texts = (
        f"{random_text(draw, 20)} {phrase} {random_text(draw, 9)}"
        for phrase in phrases * 225
    )
    rows = [(key, text, "go home" in text) for key, text in enumerate(texts)]
    docs = make_df(spark, SCHEMA, rows[:800])
    phrased = train_toxicity(docs, docs.filter("toxic AND doc_id < 400"), 0.25)
    pairs = collect_rows(
        make_df(spark, SCHEMA, rows[800:]).select("toxic", phrased.score() >= 0.3)
    )
    assert sum(truth != predicted for truth, predicted in pairs) <= 2


def test_without_confirmed_texts_the_prior_is_the_score(spark):
    docs = make_df(spark, SCHEMA, generate_synthetic_docs(random.Random(12), 20))
    untaught = train_toxicity(docs, docs.filter(F.lit(False)), 0.15)
    assert_same_rows(docs.select(untaught.score()), [(0.15,)] * 20)
