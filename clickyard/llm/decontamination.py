"""Detect and remove documents containing exact or near-exact passages from a benchmark.

The corpus is never shuffled. Instead, the benchmark's q-gram index is shipped to the executors in
size-bounded blocks, and each task filters and aligns its own documents against each block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.llm.arrays import to_list_array, to_struct_array
from clickyard.llm.groups import unique_column_name
from clickyard.llm.qgram_filter import MatchRule, QGramIndex
from clickyard.llm.texts import as_bytes, map_text_chunks
from clickyard.operators.running import running_sum, with_running_values
from clickyard.workspace import materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, edits: int>>"


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_bytes: int = 4 << 20,
    text: str = "text",
    output: str = "matches",
) -> DataFrame:
    """Add a sorted array of matched benchmark items, each with its best passage's edit distance.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Case, punctuation and whitespace are
    ignored on both sides, and texts are not truncated. The documents are scanned once per
    ``block_bytes`` of benchmark data, with only one block in memory at a time.

    All rows are preserved and processed independently. Null or empty texts on either side produce
    no matches, nor does an empty benchmark. An existing ``output`` column is overwritten.
    """
    matches_col = unique_column_name(docs, "_matches")
    df = docs.withColumn(matches_col, F.array().cast(_MATCHES_TYPE))
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, rule, block_bytes)
    ):
        if block_idx:
            df = materialize(df)
        df = df.withColumn(
            matches_col, F.concat(matches_col, _match_items(items, rule, text))
        )
    return df.withColumn(output, F.sort_array(matches_col)).drop(matches_col)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows for which ``with_benchmark_matches`` finds a match, preserving all columns."""
    matches_col = unique_column_name(docs, "matches")
    annotated_df = with_benchmark_matches(
        docs, benchmark, output=matches_col, **options
    )
    return annotated_df.filter(F.size(matches_col) == 0).drop(matches_col)


def _iter_benchmark_blocks(
    benchmark: DataFrame, rule: MatchRule, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield blocks of items, sized before collection to exceed the limit by at most one item."""
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), as_bytes("text").alias("text")
    )
    sized_df = items_df.distinct().withColumn(
        "size", F.length("text").cast("bigint") + 2 * rule.passage
    )
    if sized_df.agg(F.zeroifnull(F.sum("size"))).first()[0] <= block_bytes:
        yield sized_df.toArrow()
        return
    cumulative_df = with_running_values(
        sized_df, ["item_id", "text"], {"filled": running_sum("size")}
    )
    block_expr = F.floor((F.col("filled") - F.col("size")) / block_bytes)
    for (block_idx,) in sorted(cumulative_df.select(block_expr).distinct().collect()):
        yield cumulative_df.filter(block_expr == block_idx).toArrow()


def _match_items(items: pa.Table, rule: MatchRule, text: str) -> Column:
    index = QGramIndex(items["text"].to_pylist(), rule)
    item_ids = items["item_id"].combine_chunks()

    def match_chunk(texts: list[bytes]) -> pa.Array:
        doc_indices, item_indices, edits = (
            np.array(index.matches(texts), np.int32).reshape(-1, 3).T
        )
        matches = to_struct_array(item_id=item_ids.take(item_indices), edits=edits)
        return to_list_array(matches, np.bincount(doc_indices, minlength=len(texts)))

    return map_text_chunks(text, match_chunk, _MATCHES_TYPE)
