"""A five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, processes all of ``docs``, and reads any auxiliary data
(labelled examples or the benchmark) from the data directory ``sf_dir``. The first four stages
filter rows without modifying them; the last assigns every row a shard and a slot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyard.llm import queries
from clickyard.llm.decontamination import drop_contaminated
from clickyard.llm.jaccard import drop_near_duplicates
from clickyard.llm.sharding import with_shards
from clickyard.llm.tables import BENCHMARK, DOCUMENTS
from clickyard.llm.topics import with_tokens_and_topic
from clickyard.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored like non-toxic ones."""
    return docs.filter(
        queries.build_toxicity_model(spark, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest ID.

    Rows with a null text or ID are kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, BENCHMARK.read(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, balanced by source, language and topic. Null is its own category.

    Topics are recomputed for sampling to avoid shuffling the document text.
    """
    mixture = queries.fit_balanced_mixture(queries.build_mixing_profiles(docs))
    nested_df = docs.select(
        "doc_id", "source", "lang", "text", F.struct("*").alias("row")
    )
    return mixture.sample(with_tokens_and_topic(nested_df)).select("row.*")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` by ID and a ``slot`` within it, overwriting those columns."""
    return with_shards(docs, queries.NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
