"""Tests for temperature-based sampling over high-cardinality dimensions."""

import math

import pytest
from pyspark.sql import functions as F

from clickyard.llm import queries
from clickyard.llm.balancing import fit_tempered_mixture
from clickyard.llm.mixing import fit_mixture, compute_tempered_targets
from clickyard.llm.tables import DOCUMENTS
from tests.helpers import assert_same_rows, make_df, collect_rows, append_to_table


def test_allocates_token_budget_per_source_at_high_cardinality(spark, tmp_path):
    sizes = {f"site {n}" if n else None: 1 + n % 9 for n in range(600)}
    rows = [
        (n, "a " * size, "en", source, None)
        for n, (source, size) in enumerate(sizes.items())
    ]
    append_to_table(tmp_path, DOCUMENTS, rows)
    mixed_df = queries.source_mixing(spark, str(tmp_path))
    actual = dict(
        collect_rows(
            mixed_df.select("source", F.col("n_tokens") * F.col("probability"))
        )
    )
    # Single-token sources cannot reach their target share, so they are sampled in full.
    remaining_budget = 0.5 * sum(sizes.values()) - sum(
        size == 1 for size in sizes.values()
    )
    scale = remaining_budget / sum(
        math.sqrt(size) for size in sizes.values() if size > 1
    )
    expected = {
        source: min(size, scale * math.sqrt(size)) for source, size in sizes.items()
    }
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("cells_in_memory", [0, 1000])
def test_in_memory_and_join_based_fits_match_explicit_targets(spark, cells_in_memory):
    rows = [
        (
            3 * n + lang_index,
            f"site {n}" if n else None,
            lang,
            (1 + n * n) * (10 + lang_index) + n % 3,
        )
        for n in range(300)
        for lang_index, lang in enumerate(["en", "de", None])
    ]
    schema = "doc_id bigint, source string, lang string, n_tokens bigint"
    docs = make_df(spark, schema, [*rows, (-1, "empty", "en", None)])
    dimensions = ["source", "lang"]
    reference_mixture = fit_mixture(
        docs, compute_tempered_targets(docs, dimensions), 0.5, max_sweeps=2
    )
    mixture = fit_tempered_mixture(
        docs, dimensions, 0.5, max_sweeps=2, cells_in_memory=cells_in_memory
    )
    assert_same_rows(
        mixture.with_rate(docs),
        collect_rows(docs.select("*", reference_mixture.rate())),
    )
    assert_same_rows(mixture.sample(docs), collect_rows(reference_mixture.sample(docs)))
