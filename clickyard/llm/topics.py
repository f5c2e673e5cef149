"""Token counts and coarse topics, for data mixing on a corpus that provides neither."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyard.llm.arrays import to_struct_array, count_hashes_by_owner
from clickyard.llm.groups import unique_column_name
from clickyard.llm.texts import lowercase_texts, map_text_chunks
from clickyard.llm.words import ALNUM_OR_NON_ASCII_BYTES, split_words

# Shorter words are mostly stop words, which carry no topic information.
_KEYWORD_BYTES = 6


def with_tokens_and_topic(
    docs: DataFrame,
    topics: int = 8,
    text: str = "text",
    tokens_column: str = "n_tokens",
    topic_column: str = "topic",
) -> DataFrame:
    """Add each text's word count and a topic id from 0 to ``topics - 1``.

    The topic is a hash of the text's keyword (its most frequent long word), so texts with the same
    keyword share a topic. A text without a long word has a null topic, and a null text has a word
    count of 0. Existing columns with either output name are replaced.
    """
    profile_column = unique_column_name(docs, "_profile")
    profile = map_text_chunks(
        text,
        partial(_compute_tokens_and_topic, topics),
        "struct<tokens: bigint, topic: int>",
    )
    new_columns = {
        tokens_column: F.col(profile_column)["tokens"],
        topic_column: F.col(profile_column)["topic"],
    }
    return (
        docs.withColumn(profile_column, profile)
        .withColumns(new_columns)
        .drop(profile_column)
    )


def _compute_tokens_and_topic(topics: int, texts: list[bytes]) -> pa.Array:
    words = split_words(lowercase_texts(texts), ALNUM_OR_NON_ASCII_BYTES)
    is_long = words.lengths >= _KEYWORD_BYTES
    text_indices, hashes, counts = count_hashes_by_owner(
        words.owners[is_long], words.hashes()[is_long]
    )
    # The count in the high 32 bits selects the keyword; its hash in the low 32 bits breaks ties.
    packed_keywords = np.zeros(len(texts), np.int64)
    np.maximum.at(
        packed_keywords, text_indices, counts << 32 | hashes.astype(np.uint32)
    )
    topic_ids = pa.array(
        (packed_keywords.astype(np.uint32) % topics).astype(np.int32),
        mask=packed_keywords == 0,
    )
    return to_struct_array(tokens=words.counts, topic=topic_ids)
