"""Tests for vectorised word splitting against Python's built-in split."""

import random

import numpy as np
import pyarrow as pa

from clickyard.llm.texts import iter_chunks
from clickyard.llm.words import ALNUM_OR_NON_ASCII_BYTES, split_words
from tests.llm.corpus import random_text


def test_hashes_map_one_to_one_to_words():
    rng = random.Random(1)
    edge_cases = ["", " \t\n\v\f\r", "a a\x00 a\x00\x00 a\xa0b", "x" * 5000, "x" * 5001]
    swapped_parts = " ".join(
        "head1234" + suffix for suffix in ("a" * 8 + "b" * 8, "b" * 8 + "a" * 8)
    )
    texts = [
        text.encode()
        for text in (*edge_cases, swapped_parts, random_text(rng, 20_000), "")
    ]
    words = split_words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_stems_ignore_suffixes_and_punctuation_can_split_words():
    stems = split_words([b"walking,walked;wall"], ALNUM_OR_NON_ASCII_BYTES).stem_hashes(
        4
    )
    assert len(stems) == 3 and stems[0] == stems[1] != stems[2]


def test_blank_texts_produce_no_hashes():
    assert np.array_equal(split_words([b"", b" "]).hashes(), [])


def test_chunks_preserve_whole_texts_in_order_and_limit_size():
    texts = [b"x" * size for size in (0, 5_000_000, *[100_000] * 30, 0)]
    chunks = list(iter_chunks(pa.array(texts)))
    assert sum(chunks, []) == texts
    assert max(sum(map(len, chunk[:-1])) for chunk in chunks) <= 1 << 20
