"""The corpus pipeline, stage by stage. The insults here are made up for the tests."""

import pytest

import corpus_pipeline
from clickyard.llm.tables import DOCUMENTS
from clickyard.workspace import materialize
from tests.helpers import make_df, collect_rows
from tests.llm.test_sharding import assert_gapless


def test_each_stage_drops_expected_rows_without_modifying_others(
    spark, odd_corpus, clashing_columns
):
    docs = DOCUMENTS.read(spark, odd_corpus)
    null_id_df = make_df(spark, DOCUMENTS.schema, [(None, "no id", None, None, None)])
    passthrough_columns = clashing_columns | dict.fromkeys(
        ["topic", "n_tokens"], clashing_columns["id"]
    )
    docs = (
        docs.union(docs.filter("doc_id = 10"))
        .union(null_id_df)
        .withColumns(passthrough_columns)
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_rows, docs = collect_rows(docs), materialize(
            stage(spark, docs, odd_corpus)
        )
        assert set(collect_rows(docs)) <= set(input_rows)
        removed_ids[name] = {
            row[0] for row in set(input_rows) - set(collect_rows(docs))
        }
    assert removed_ids["toxicity"] == set(range(9, 90, 5))
    assert removed_ids["ngram_jaccard_join"] == {3, 5, 7}
    assert removed_ids["benchmark_decontamination"] == {8}
    assert docs.distinct().count() == docs.count()

    sharded_df = corpus_pipeline.assign_shards(spark, docs, odd_corpus)
    assert set(collect_rows(sharded_df.drop("shard", "slot"))) == set(
        collect_rows(docs)
    )


def test_full_pipeline_retains_about_half_of_clean_text(spark, shop_dir):
    result_df = corpus_pipeline.run(spark, shop_dir)
    docs = DOCUMENTS.read(spark, shop_dir)
    assert result_df.columns == [*docs.columns, "shard", "slot"]
    retained_chars, total_chars = (
        df.groupBy().sum("n_chars").first()[0] for df in (result_df, docs)
    )
    assert retained_chars / total_chars == pytest.approx(0.4, abs=0.1)
    assert_gapless(collect_rows(result_df.select("shard", "slot")))


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
