"""N-gram Jaccard self-join using MinHash LSH, with candidates verified on full n-gram sets."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyard.columns import named
from clickyard.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    count_hashes_by_owner,
    mix64,
    run_ids,
    concat_ranges,
    run_offsets,
)
from clickyard.llm.groups import unique_column_name
from clickyard.llm.linking import ROUNDING_MARGIN, SKETCH_TYPE, Similarity, link_similar
from clickyard.llm.prefix_filter import build_prefix_buckets
from clickyard.llm.texts import lowercase_texts, map_text_chunks
from clickyard.llm.words import split_words

# Texts with more n-grams count proportionally more toward the block size.
_BASELINE_NGRAM_COUNT = 512
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class Banding:
    """LSH parameters: a pair is a candidate if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the most rows per band, then the fewest bands, that reach ``recall`` at the threshold.

    More rows per band produce fewer false positives but require more bands.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).recall(threshold) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram_words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 256,
    block_size: int = 1024,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    Returns one row per id with ``class_id`` (the minimum id in its connected component) and
    ``n_links`` (the number of directly linked documents). A pair exactly at the threshold is found
    with probability ``recall``, and more similar pairs with higher probability. Pairs below the
    threshold are never linked.

    Texts are lowercased and tokenized on ASCII whitespace. A text with fewer than ``ngram_words``
    words yields a single n-gram of all its words, so all empty and blank texts form one cluster.
    Null texts are never linked. Rows with the same id count as one document, and rows with a null
    id are dropped. Other columns are ignored.
    """
    if not 0 < threshold <= 1 or ngram_words < 1:
        raise ValueError(
            "the threshold must lie in (0, 1], and an n-gram needs at least one word"
        )
    banding = choose_banding(threshold, recall, max_hashes)
    sketch = map_text_chunks(
        "value", partial(_compute_minhash_sketch, ngram_words, banding), SKETCH_TYPE
    )
    values_df = docs.select(
        named(id_column).alias("id"), named(text).cast("binary").alias("value")
    )
    similarity = Similarity(
        sketch=F.when(F.col("value").isNotNull(), sketch),
        linked=partial(_similar, ngram_words, threshold),
        halfway=partial(_similar, ngram_words, (1 + threshold) / 2 + ROUNDING_MARGIN),
        refine=partial(_bucket_by_rare_ngrams, ngram_words, threshold, block_size),
    )
    linked_df = link_similar(values_df, similarity, block_size)
    return linked_df.select(
        F.col("id").alias(id_column), F.col("root").alias("class_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", **join_options
) -> DataFrame:
    """Keep the document with the minimum id per ``jaccard_join`` cluster, preserving all columns.

    Rows with the same id are deduplicated to one row containing the text that was compared. Rows
    with a null id cannot be linked and are all retained.
    """
    clusters_df = jaccard_join(docs, id_column=id_column, text=text, **join_options)
    roots_df = clusters_df.toDF("id", "class_id", "n_links").filter("id = class_id")
    retained_df = docs.join(
        roots_df.select(F.col("id").alias(id_column)), id_column, "left_semi"
    )
    row_num_col = unique_column_name(docs, "copy_no")
    window = Window.partitionBy(named(id_column)).orderBy(
        F.xxhash64(named(text).cast("binary"))
    )
    deduped_df = retained_df.withColumn(
        row_num_col, F.row_number().over(window)
    ).filter(F.col(row_num_col) == 1)
    return deduped_df.select(*map(named, docs.columns)).union(
        docs.filter(named(id_column).isNull())
    )


def _hash_ngrams(ngram_words: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return all word n-gram hashes, including duplicates, and the n-gram count per text."""
    words = split_words(lowercase_texts(texts))
    padded_lengths = np.maximum(words.counts, ngram_words)
    padded = np.zeros(padded_lengths.sum(), np.uint64)
    padded[concat_ranges(run_offsets(padded_lengths), words.counts)] = words.hashes()
    hashes = np.zeros(len(padded) - ngram_words + 1, np.uint64)
    for offset in range(ngram_words):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset + len(hashes)]
    counts = padded_lengths - ngram_words + 1
    return mix64(hashes[concat_ranges(run_offsets(padded_lengths), counts)]), counts


def _compute_minhash_sketch(
    ngram_words: int, banding: Banding, texts: list[bytes]
) -> pa.Array:
    ngrams, counts = _hash_ngrams(ngram_words, texts)
    hashes = ngrams.astype(np.uint32) | np.uint32(1)
    offsets = run_offsets(counts)
    # The hashes are already well mixed, so an odd multiplier is a sufficiently random permutation.
    seeds = mix64(np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    minhashes = np.array(
        [np.minimum.reduceat(hashes * factor, offsets) for factor in multipliers]
    )
    buckets = seeds[: banding.bands, None]
    for row in minhashes.reshape(banding.rows, banding.bands, len(texts)):
        buckets = mix64(buckets + row)
    return to_struct_array(
        buckets=to_list_array(
            buckets.T.ravel().view(np.int64), np.full(len(texts), banding.bands)
        ),
        weight=np.maximum(counts / _BASELINE_NGRAM_COUNT, 1.0),
    )


def _bucket_by_rare_ngrams(
    ngram_words: int, threshold: float, block_size: int, crowd: DataFrame
) -> DataFrame:
    def hash_distinct_ngrams(texts: list[bytes]) -> pa.Array:
        ngrams, counts = _hash_ngrams(ngram_words, texts)
        doc_indices, ngrams, _ = count_hashes_by_owner(run_ids(counts), ngrams)
        return to_list_array(ngrams.view(np.int64), np.bincount(doc_indices))

    elements = map_text_chunks("value", hash_distinct_ngrams, "array<bigint>").alias(
        "elements"
    )
    return build_prefix_buckets(crowd.select("id", elements), threshold, block_size)


def _similar(
    ngram_words: int,
    threshold: float,
    texts: pa.Array,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a boolean matrix of the pairs whose Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed by multiplying incidence matrices in chunks of n-grams.
    """
    ngrams, counts = _hash_ngrams(ngram_words, texts.to_pylist())
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    doc_indices = run_ids(counts)[order]
    is_new_ngram = np.append(True, ngrams[1:] != ngrams[:-1])
    is_distinct = is_new_ngram | np.append(True, doc_indices[1:] != doc_indices[:-1])
    doc_indices = doc_indices[is_distinct]
    is_new_ngram = is_new_ngram[is_distinct]
    set_sizes = np.bincount(doc_indices)

    is_shared = ~(is_new_ngram & np.append(is_new_ngram[1:], True))
    doc_indices = doc_indices[is_shared]
    columns = np.cumsum(is_new_ngram[is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    chunk_size = max(1, _MATRIX_CELLS // len(texts))
    intersection = np.zeros((len(left), len(right)))
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(texts), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[doc_indices[chunk], columns[chunk] - start] = 1
        intersection += incidence[left] @ incidence[right].T
    return (
        intersection / (set_sizes[left, None] + set_sizes[right] - intersection)
        >= threshold
    )
