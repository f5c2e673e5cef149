"""Tests for the built-in corpus jobs on typical, edge-case and empty tables."""

import html
import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickyard.llm import queries, queries_sql
from clickyard.llm.__main__ import main
from clickyard.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES, TABLES
from tests.helpers import assert_same_rows, collect_rows, append_to_table
from tests.llm.test_sharding import assert_gapless


def read_table_rows(table, data_dir: str) -> list[tuple]:
    return collect_rows(pq.read_table(table.path(data_dir)))


def read_document_texts(data_dir: str) -> dict:
    return {row[0]: row[1] for row in read_table_rows(DOCUMENTS, data_dir)}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def fetch_sql_rows(sql: str, data_dir: str, **extra_tables: pa.Table) -> list[tuple]:
    tables = {table.name: pq.read_table(table.path(data_dir)) for table in TABLES}
    with duckdb.connect() as connection:
        for name, table in (tables | extra_tables).items():
            connection.from_arrow(table).create(name)
        return connection.execute(sql).fetchall()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(
            queries.ngram_jaccard_join, queries_sql.JACCARD_CLASSES, id="texts"
        ),
        pytest.param(
            queries.embedding_near_dedup, queries_sql.EMBEDDING_COMPONENTS, id="vectors"
        ),
    ],
)
def test_near_duplicates_match_reference_sql(spark, corpus_dir, job, sql):
    assert_same_rows(job(spark, corpus_dir), fetch_sql_rows(sql, corpus_dir))


def test_base_scores_match_reference_sql(spark, corpus_dir, shop_dir):
    ids = pa.array(read_document_texts(corpus_dir), pa.int64())
    held_out = pa.array(
        [assign_fold(doc_id, 5) == 1 for doc_id in ids.to_pylist()], pa.bool_()
    )
    folds = pa.table({"doc_id": ids, "held_out": held_out})
    scores = queries.suffix_tree_scores(spark, corpus_dir)
    expected = fetch_sql_rows(queries_sql.UNIGRAM_SCORES, corpus_dir, folds=folds)
    assert_same_rows(scores.drop("score"), expected)
    if corpus_dir == shop_dir:
        base_score, tree_score = (
            scores.filter("held_out").groupBy().sum("base_score", "score").first()
        )
        assert base_score < tree_score < 0


@pytest.mark.parametrize(
    ("job", "column", "threshold", "accuracy"),
    [(queries.quality_scores, 1, 0.7, 0.97), (queries.toxicity_scores, 2, 0.3, 0.97)],
)
def test_every_text_is_scored(
    spark, corpus_dir, shop_dir, job, column, threshold, accuracy
):
    rows = collect_rows(job(spark, corpus_dir))
    assert sorted(row[0] for row in rows) == sorted(read_document_texts(corpus_dir))
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (assign_fold(doc_id, 4) == 2)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
    if corpus_dir == shop_dir:
        labels = {row[0]: row[column] for row in read_table_rows(LABELS, corpus_dir)}
        correct = [
            labels[row[0]] == row[3] for row in rows if row[1] and row[0] in labels
        ]
        assert sum(correct) / len(correct) >= accuracy


@pytest.mark.parametrize("job", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_affect_scores(spark, odd_corpus, tmp_path, job):
    labels = read_table_rows(LABELS, odd_corpus)
    append_to_table(
        tmp_path,
        LABELS,
        [(row[0], 0, 1) if assign_fold(row[0], 4) == 2 else row for row in labels],
    )
    append_to_table(tmp_path, DOCUMENTS, read_table_rows(DOCUMENTS, odd_corpus))
    assert_same_rows(job(spark, str(tmp_path)), collect_rows(job(spark, odd_corpus)))


def test_shards_include_sizes_and_checksums(spark, corpus_dir):
    rows = collect_rows(queries.jump_sharding(spark, corpus_dir))
    encoded = {
        doc_id: (text or "").encode()
        for doc_id, text in read_document_texts(corpus_dir).items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "key")
        for doc_id, text in encoded.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert all(
        0 <= shard < 8 and new_shard in (shard, 8) for *_, shard, _, new_shard in rows
    )
    assert_gapless([row[4:6] for row in rows])


def test_html_extraction_returns_article_text(spark, corpus_dir):
    expected = []
    for page_id, url, page in read_table_rows(PAGES, corpus_dir):
        article = (page or "").split("<article>")[-1].split("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, corpus_dir), expected)


def test_documents_with_benchmark_items_are_flagged(spark, corpus_dir):
    items = [
        row for row in read_table_rows(BENCHMARK, corpus_dir) if len(row[1] or "") >= 80
    ]
    texts = read_document_texts(corpus_dir)
    rows = collect_rows(queries.benchmark_decontamination(spark, corpus_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, contaminated, item_ids, _ in rows:
        text = texts[doc_id] or ""
        assert contaminated == bool(item_ids)
        assert {item_id for item_id, item in items if item in text} <= set(item_ids)
        for item in (item for item_id, item in items if item_id in item_ids):
            assert any(
                item[start : start + 30] in text for start in range(len(item) - 29)
            )


def test_line_dedup_removes_duplicate_lines(spark, corpus_dir):
    rows = collect_rows(queries.line_dedup(spark, corpus_dir))
    remaining_lines = [
        line for row in rows for line in (row[1] or "").split("\n") if line.strip()
    ]
    assert sorted(row[0] for row in rows) == sorted(read_document_texts(corpus_dir))
    assert len(remaining_lines) == len(set(remaining_lines))
    assert len(remaining_lines) == sum(
        total - exact - near for *_, total, exact, near in rows
    )


def test_source_mixing_samples_half_the_tokens_in_expectation(spark, corpus_dir):
    rows = queries.source_mixing(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(read_document_texts(corpus_dir))
    expected_tokens = sum(row.n_tokens * row.probability for row in rows)
    assert expected_tokens == pytest.approx(
        sum(row.n_tokens for row in rows) / 2, rel=1e-3
    )


def test_cli_writes_result(spark, odd_corpus, tmp_path):
    main(["jump_sharding", odd_corpus, f"{tmp_path}/result"], spark)
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert_same_rows(result_df, collect_rows(queries.jump_sharding(spark, odd_corpus)))
