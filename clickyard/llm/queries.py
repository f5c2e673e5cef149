"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.llm.balancing import TemperedMixture, fit_tempered_mixture
from clickyard.llm.decontamination import with_benchmark_matches
from clickyard.llm.embedding_dedup import find_embedding_duplicates
from clickyard.llm.jaccard import jaccard_join
from clickyard.llm.line_dedup import dedup_lines
from clickyard.llm.main_text import with_main_text
from clickyard.llm.mixing import draw_count
from clickyard.llm.quality import train_quality
from clickyard.llm.sharding import compute_shard_id, with_shards
from clickyard.llm.suffix_tree import train_suffix_tree
from clickyard.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from clickyard.llm.text_statistics import document_statistics
from clickyard.llm.texts import as_bytes
from clickyard.llm.topics import with_tokens_and_topic
from clickyard.llm.toxicity import ToxicityModel, train_toxicity
from clickyard.workspace import materialize

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
NUM_SHARDS = 8
MIX_DIMENSIONS = ("source", "lang", "topic")
MIX_BUDGET_SHARE = 0.5


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The 25% marked ``held_out`` are excluded from training."""
    score = build_toxicity_model(spark, data_dir).score()
    return _with_predictions(DOCUMENTS.read(spark, data_dir), score, TOXICITY_THRESHOLD)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count at Jaccard >= 0.8 on word 5-grams."""
    return jaccard_join(DOCUMENTS.read(spark, data_dir))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and ``sampled`` flag for a 50% token budget.

    Target shares by source, language and topic are proportional to the square root of token count.
    """
    profiles = build_mixing_profiles(DOCUMENTS.read(spark, data_dir))
    rates_df = fit_balanced_mixture(profiles).with_rate(profiles, "probability")
    return rates_df.withColumn("sampled", draw_count(F.col("probability")) > 0)


def jump_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with eight shards, and its shard with nine.

    ``size`` is the text's byte length plus one separator. Null text is treated as empty, with
    checksum 0.
    """
    digests = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        (F.octet_length(as_bytes("text")).cast("bigint") + 1).alias("size"),
        F.crc32(as_bytes("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    resharded_df = digests.withColumn(
        "grown_shard", compute_shard_id(digests, "doc_id", NUM_SHARDS + 1)
    )
    return with_shards(resharded_df, NUM_SHARDS).select(
        *digests.columns, "shard", "slot", "grown_shard"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within two edits of an earlier line, and return the texts with line counts."""
    return dedup_lines(DOCUMENTS.read(spark, data_dir).select("doc_id", "text"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, with item ids and minimum edit distance."""
    docs = DOCUMENTS.read(spark, data_dir)
    benchmark = BENCHMARK.read(spark, data_dir)
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.array_distinct("matches.item_id").alias("item_ids"),
        F.array_min("matches.edits").alias("fewest_edits"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. The 25% marked ``held_out`` are excluded from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    stats_df = materialize(
        docs.select("doc_id", document_statistics().alias("statistics"))
    )
    model = train_quality(
        materialize(stats_df.join(_read_training_labels(spark, data_dir), "doc_id"))
    )
    return _with_predictions(stats_df, model.score(), QUALITY_THRESHOLD)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    pages = with_main_text(PAGES.read(spark, data_dir))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and connected component, per label, at cosine >= 0.98."""
    return find_embedding_duplicates(EMBEDDINGS.read(spark, data_dir), within="label")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability. Training excludes the 20% marked ``held_out``."""
    docs = DOCUMENTS.read(spark, data_dir)
    held_out = _in_fold(1, of=5)
    tree = train_suffix_tree(docs.filter(~held_out))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on the documents labelled toxic. Other labels are only used to estimate the prior."""
    labels = _read_training_labels(spark, data_dir)
    prior = labels.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    docs = DOCUMENTS.read(spark, data_dir).filter(~_is_held_out_label())
    return train_toxicity(docs, labels.filter(F.col("toxic") == 1), prior)


def build_mixing_profiles(docs: DataFrame) -> DataFrame:
    """Materialize each document's id, mixing dimensions and token count."""
    return materialize(
        with_tokens_and_topic(docs).select("doc_id", *MIX_DIMENSIONS, "n_tokens")
    )


def fit_balanced_mixture(profiles: DataFrame) -> TemperedMixture:
    return fit_tempered_mixture(profiles, MIX_DIMENSIONS, MIX_BUDGET_SHARE)


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return LABELS.read(spark, data_dir).filter(~_is_held_out_label())


def _with_predictions(df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = df.select(
        "doc_id", _is_held_out_label().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _is_held_out_label() -> Column:
    return _in_fold(2, of=4)


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
