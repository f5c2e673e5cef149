import random

import pytest
from pyspark.sql import functions as F

from clickyard.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES, TABLES
from tests.helpers import append_to_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, random_text


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty-corpus")
    for table in TABLES:
        append_to_table(directory, table, [])
    return str(directory)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    """Write synthetic tables with nulls in all non-ID columns and blank, long and duplicate texts."""
    directory = tmp_path_factory.mktemp("odd-corpus")
    rng = random.Random(0)
    benchmark_item = random_text(rng, 30)
    long_text = random_text(rng, 40_000)
    texts = [
        None,
        None,
        "",
        " \n\t",
        "One",
        "oNE",
        long_text,
        f"{long_text} more",
        f"É\x00😀 {benchmark_item} end",
    ]
    texts += [
        random_text(rng, 30) + " blockhead" * 2 * (n % 5 == 4) for n in range(9, 90)
    ]
    lang_source_pairs = [
        (None, None),
        ("en", None),
        (None, "web"),
        ("de", "web"),
        ("en", "books"),
    ] * 18
    append_to_table(
        directory,
        DOCUMENTS,
        [(n, text, *lang_source_pairs[n // 2], None) for n, text in enumerate(texts)],
    )
    labels = [
        (n, [None, 0, 1][n % 3], int(n % 5 == 4) if n > 8 else None) for n in range(95)
    ]
    append_to_table(directory, LABELS, labels)
    append_to_table(
        directory,
        BENCHMARK,
        [(1, benchmark_item), (1, benchmark_item), (2, None), (3, ""), (None, "one")],
    )
    append_to_table(
        directory,
        PAGES,
        [(1, None, None), (2, "u", ""), (3, "u", "<p>a<"), (4, "u", f"<p>{long_text}")],
    )
    vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [1, 2],
        [1, 2],
        [2, 4.1],
        [1, 2, 0],
    ]
    append_to_table(
        directory,
        EMBEDDINGS,
        [(n, v, n // 9 or None) for n, v in enumerate(vectors * 3)],
    )
    return str(directory)


@pytest.fixture(params=["shop_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def clashing_columns(spark) -> dict:
    return {name: F.lit("theirs") for name in CONFLICTING_COLUMN_NAMES}
