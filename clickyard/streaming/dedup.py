"""Streaming deduplication with no limit on how far apart duplicates may arrive."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickyard.session import register_module_by_value

register_module_by_value(__name__)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep one row for each value of ``key``, tracking seen keys in the state store.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a hot key, such as a
    heartbeat, would be shuffled to one task. Deduplicating each Arrow batch first limits this skew.
    """
    locally_deduped = stream.mapInArrow(
        partial(_deduplicate_within_batches, key=key), stream.schema
    )
    return locally_deduped.dropDuplicates([key])


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = batch[key].dictionary_encode(null_encoding="encode").indices
        yield batch.take(np.unique(codes.to_numpy(), return_index=True)[1])
