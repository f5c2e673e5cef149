"""Language-agnostic text quality statistics, computed over each document's full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from clickyard.llm.arrays import to_list_array, count_hashes_by_owner
from clickyard.llm.texts import map_text_chunks
from clickyard.llm.words import split_words

_CHARACTER_CLASSES = {
    "capital_share": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit_share": b"0123456789",
    "punctuation_share": b".,;:'\"()-",
    "symbol_share": b"!#$%&*+/<=>?@[\\]^_`{|}~",
}
STATISTICS = (
    "log_words",
    "log_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "log_words_per_line",
    "repeated_line_share",
    *_CHARACTER_CLASSES,
)


def document_statistics(text: str = "text") -> Column:
    """Return an array of doubles in ``STATISTICS`` order. All are 0 for a null or empty text."""
    return map_text_chunks(text, _compute_statistics, "array<double>")


def _compute_statistics(texts: list[bytes]) -> pa.Array:
    words = split_words([text.lower() for text in texts])
    text_indices = words.owners
    hashes = words.hashes()

    def mean_per_word(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / np.maximum(words.counts, 1)

    term_text_indices, _, term_counts = count_hashes_by_owner(text_indices, hashes)
    max_term_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_counts, term_text_indices, term_counts)
    bigram_text_indices, _, _ = count_hashes_by_owner(*words.pairs(hashes))

    lines_by_text = [text.split(b"\n") for text in texts]
    duplicate_line_bytes = [
        sum(map(len, lines)) - sum(map(len, set(lines))) for lines in lines_by_text
    ]
    sizes = np.array([max(len(text), 1) for text in texts])

    def character_fraction(characters: bytes) -> np.ndarray:
        return [
            len(text) - len(text.translate(None, characters)) for text in texts
        ] / sizes

    columns = [
        np.log1p(words.counts),
        np.log1p(mean_per_word(text_indices, words.lengths)),
        mean_per_word(text_indices, words.lengths <= 3),
        mean_per_word(term_text_indices),
        max_term_counts / np.maximum(words.counts, 1),
        mean_per_word(bigram_text_indices),
        np.log1p(words.counts / [len(lines) for lines in lines_by_text]),
        duplicate_line_bytes / sizes,
        *map(character_fraction, _CHARACTER_CLASSES.values()),
    ]
    return to_list_array(
        np.column_stack(columns).ravel(), np.full(len(texts), len(columns))
    )
