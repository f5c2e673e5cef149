"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Exact duplicates are removed by hash. The distinct lines then go through the edit-distance join in
:mod:`clickyard.llm.segment_join`, initially as hashes only; text is fetched just for lines that
share a key with another line. Only DataFrame operations are used, so no Python runs on executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyard.columns import let, named
from clickyard.llm.groups import GROUP_SIZE, unique_column_name
from clickyard.llm.segment_join import (
    find_later_near_duplicates,
    find_shared_key_entries,
    with_segment_keys,
)
from clickyard.workspace import materialize

_COUNT_COLUMNS = ("n_lines", "n_exact_copies", "n_near_copies")


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    block_size: int = 256,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove lines that are within ``max_edits`` of any earlier line in the corpus.

    Lines are ordered by document id (nulls first), then by line number. Lines shorter than
    ``min_length`` characters match only exact duplicates, since two edits turn "No" into "OK".
    Blank lines are always preserved as formatting. The result is exact: no segment is skipped for
    being too frequent.

    All rows are preserved. ``text`` is replaced, and the counts ``n_lines`` (non-blank lines),
    ``n_exact_copies`` and ``n_near_copies`` are added, overwriting columns with those names. Null
    texts remain null. Rows with the same id and text count as one document and get the same result.
    """
    doc_key = F.struct(
        named(id_column).alias("id"), F.hash(named(text)).alias("variant")
    )
    texts_df = docs.select(doc_key.alias("doc"), named(text).alias("text"))
    first_occurrences_df = materialize(
        _find_first_occurrences(texts_df, max_edits, min_length)
    )
    near_dups_df = find_later_near_duplicates(
        _find_candidates(first_occurrences_df, texts_df, max_edits),
        max_edits,
        block_size,
    )

    key_col, line_nos_col, result_col = (
        unique_column_name(docs, name) for name in ("_doc", "_numbers", "_outcome")
    )
    line_nos_df = (
        first_occurrences_df.select("doc", F.col("line_no").alias("first"))
        .unionByName(
            near_dups_df.select("place.*").toDF("doc", "near"), allowMissingColumns=True
        )
        .groupBy("doc")
        .agg(
            F.struct(
                F.collect_list("first").alias("first"),
                F.collect_set("near").alias("near"),
            )
        )
        .toDF(key_col, line_nos_col)
    )
    counts = {name: F.col(result_col)[name] for name in _COUNT_COLUMNS}
    return (
        docs.withColumn(key_col, doc_key)
        .join(line_nos_df.hint("shuffle_hash"), key_col, "left")
        .withColumn(result_col, _build_dedup_result(named(text), F.col(line_nos_col)))
        .withColumns({text: F.col(result_col)["text"], **counts})
        .drop(key_col, line_nos_col, result_col)
    )


def _find_first_occurrences(
    texts_df: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return each distinct line's first position and segment keys, shuffling hashes, not text."""
    line = F.col("line")
    meets_min_length = F.length(F.substring(line, 1, min_length)) >= min_length
    occurrence = F.struct(
        "doc", "line_no", F.when(meets_min_length, F.col("keys")).alias("keys")
    )
    lines_df = texts_df.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return (
        with_segment_keys(lines_df.filter(~_is_blank(line)), "line", max_edits)
        .select(
            F.xxhash64(line).alias("hash"),
            F.hash(line).alias("check"),
            occurrence.alias("first"),
        )
        .groupBy("hash", "check")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )


def _find_candidates(
    first_occurrences_df: DataFrame, texts_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return lines that share an index key with another line, with their text and ``shared`` keys."""
    candidates_df = materialize(
        find_shared_key_entries(first_occurrences_df, max_edits, spread_by="doc")
        .groupBy("doc", "line_no")
        .agg(
            F.collect_list(F.struct("key", "key_no", "indexed", GROUP_SIZE)).alias(
                "shared"
            )
        )
        .groupBy("doc")
        .agg(F.collect_list(F.struct("line_no", "shared")).alias("wanted"))
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted", lambda entry: entry.withField("line", lines[entry["line_no"]])
        )

    return (
        texts_df.join(candidates_df.hint("shuffle_hash"), "doc")
        .select("doc", F.inline(let(F.split("text", "\n"), attach_line_text)))
        .select(F.struct("doc", "line_no").alias("place"), "line", "shared")
    )


def _build_dedup_result(text: Column, line_nos: Column) -> Column:
    """Build the cleaned text and counts from first-occurrence and near-duplicate line numbers."""
    first_occurrences, near_dups = (
        F.coalesce(line_nos[name], F.array()) for name in ("first", "near")
    )

    def process_lines(lines: Column) -> Column:
        def build_result(blank_indices: Column) -> Column:
            retained_indices = F.sort_array(
                F.concat(F.array_except(first_occurrences, near_dups), blank_indices)
            )
            n_lines = F.zeroifnull(F.array_size(lines) - F.array_size(blank_indices))
            return F.struct(
                F.array_join(
                    F.transform(retained_indices, lambda idx: lines[idx]), "\n"
                ).alias("text"),
                n_lines.alias("n_lines"),
                (n_lines - F.array_size(first_occurrences)).alias("n_exact_copies"),
                F.array_size(near_dups).alias("n_near_copies"),
            )

        nullable_indices = F.transform(
            lines, lambda line, idx: F.when(_is_blank(line), idx)
        )
        return let(
            F.filter(nullable_indices, lambda idx: idx.isNotNull()), build_result
        )

    return let(F.split(text, "\n"), process_lines)


def _is_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(" \t\r")) == ""
