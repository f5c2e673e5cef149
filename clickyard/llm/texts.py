"""Helpers for passing texts to vectorised Python code in chunks of bounded size.

A chunk is a list of whole texts as UTF-8 bytes, about a megabyte in total, so the arrays derived
from it fit in the CPU cache. Longer texts are never split: memory usage scales with the longest
text, not with the batch or partition size. Null texts are treated as empty.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyard.columns import named
from clickyard.llm.arrays import slice_by_weight

_CHUNK_BYTES = 1 << 20
# Fixed overhead added to each text's size, which bounds the number of texts in a chunk.
_BYTES_PER_TEXT = 256


def as_bytes(text: str) -> Column:
    """Cast a text column to the non-null binary form that ``iter_chunks`` expects."""
    return F.coalesce(named(text).cast("string"), F.lit("")).cast("binary")


def iter_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    sizes = pc.binary_length(texts).to_numpy().astype("int64") + _BYTES_PER_TEXT
    for chunk_slice in slice_by_weight(sizes, _CHUNK_BYTES):
        yield texts[chunk_slice].to_pylist()


def map_text_chunks(
    text: str, func: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to each chunk on the executors, returning a column with one value per text."""

    @F.arrow_udf(result_type)
    def map_chunks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (func(chunk) for texts in batches for chunk in iter_chunks(texts))

    # The UDF is deterministic, but marking it otherwise stops Catalyst inlining it into filters.
    return map_chunks_udf.asNondeterministic()(as_bytes(text))


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8, substituting replacement characters for invalid bytes."""
    return text.decode(errors="replace")


def lowercase_texts(texts: list[bytes]) -> list[bytes]:
    """Lowercase the texts, including non-ASCII characters."""
    return [
        text.lower() if text.isascii() else decode_utf8(text).lower().encode()
        for text in texts
    ]
