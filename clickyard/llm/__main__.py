"""Run a built-in corpus job: ``python -m clickyard.llm JOB DATA_DIR RESULT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickyard import folders
from clickyard.llm import queries
from clickyard.session import build_session, session_settings, get_shuffle_settings
from clickyard.workspace import scratch_space

JOBS = (
    queries.html_extraction,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.suffix_tree_scores,
    queries.ngram_jaccard_join,
    queries.embedding_near_dedup,
    queries.line_dedup,
    queries.benchmark_decontamination,
    queries.source_mixing,
    queries.jump_sharding,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="clickyard.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="the folder that holds the tables")
    parser.add_argument("result", help="a new folder for the job's result")
    args = parser.parse_args(argv)

    spark = spark or build_session()
    settings = get_shuffle_settings(spark, folders.size_in_bytes(spark, args.data_dir))
    with session_settings(spark, settings), scratch_space(spark):
        jobs[args.job](spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
