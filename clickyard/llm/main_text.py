"""Extract the main text of a web page using line-based text density.

After stripping markup, text lengths are summed over a sliding window of lines, and zero-density
windows split the page into regions. Prose forms dense regions, while boilerplate such as menus and
fine print is sparse or separated by gaps. The main text runs from the start of the first region
that reaches the density threshold to the end of the last such region.
"""

from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickyard.llm.markup import Line, extract_page_lines
from clickyard.llm.texts import decode_utf8, map_text_chunks

# Weight applied to text outside the article or main section, if the page marks one.
_OUTSIDE_WEIGHT = 0.1


def with_main_text(
    pages: DataFrame,
    window: int = 2,
    threshold_chars: int = 250,
    threshold_ratio: float = 0.4,
    html: str = "html",
    output: str = "text",
) -> DataFrame:
    """Add each page's main text as its content blocks in order, space-separated, without a shuffle.

    A window is dense if it reaches ``threshold_chars`` characters or ``threshold_ratio`` of the
    page's densest window, so even a one-word article is extracted. Pages are not truncated, and
    malformed markup is parsed on a best-effort basis. Null, empty and boilerplate-only pages yield
    an empty string. Rows are processed independently. An existing ``output`` column is overwritten.
    """
    if window < 1 or threshold_chars < 1 or not 0 < threshold_ratio <= 1:
        raise ValueError(
            "window and surge_chars must be positive, and surge_share lie in (0, 1]"
        )

    def extract_chunk(chunk: list[bytes]) -> pa.Array:
        parsed_pages = (extract_page_lines(decode_utf8(page)) for page in chunk)
        texts = [
            _extract_dense_region(lines, window, threshold_chars, threshold_ratio)
            for lines in parsed_pages
        ]
        return pa.array(texts, pa.string())

    return pages.withColumn(output, map_text_chunks(html, extract_chunk, "string"))


def _extract_dense_region(
    lines: list[Line], window: int, threshold_chars: int, threshold_ratio: float
) -> str:
    text_indices = [idx for idx, line in enumerate(lines) if line.length]
    if not text_indices:
        return ""
    top_rank = max(lines[idx].rank for idx in text_indices)
    lengths = [
        line.length * (1 if line.rank == top_rank else _OUTSIDE_WEIGHT)
        for line in lines
    ]
    # Sum over a trailing window. Each zero-density window ends a region; the next starts after it.
    density = np.convolve(lengths, np.ones(window))[: len(lines)]
    region_ids = np.cumsum(density == 0)
    dense_region_ids = region_ids[
        density >= min(threshold_chars, threshold_ratio * density.max())
    ]
    content_lines = []
    for region_id, indices in groupby(text_indices, region_ids.__getitem__):
        if dense_region_ids[0] <= region_id <= dense_region_ids[-1]:
            indices = list(indices)
            content_lines += lines[indices[0] : indices[-1] + 1]
    return " ".join(line.text for line in content_lines if line.text)
