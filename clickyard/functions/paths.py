"""Column expressions for parsing file paths and estimating NameNode memory usage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule of thumb: a Hadoop NameNode needs one gigabyte of memory per million files.
FILES_PER_GB = 1_000_000

# One file system block. Anything smaller counts as a small file.
TARGET_FILE_BYTES = 128 << 20


def basename(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def dirname(path: Column) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    # Slice as binary to avoid the cost of counting characters.
    num_bytes = F.octet_length(path) - F.octet_length(basename(path)) - 1
    return F.substring(path.cast("binary"), 1, num_bytes).cast("string")


def is_data_file(path: Column) -> Column:
    """Return false for markers such as ``_SUCCESS`` and for hidden files such as checksums."""
    return ~F.substring(basename(path).cast("binary"), 1, 1).isin(b"_", b".")


def is_uncommitted(path: Column) -> Column:
    """Check whether a file is under ``_temporary``, where tasks write until the job commits."""
    return path.contains("/_temporary/") | path.startswith("_temporary/")


def folder_and_ancestors(folder: Column) -> Column:
    """Expand ``/a/b`` to ``[/a, /a/b]``, excluding the empty root. Paths are not normalized."""
    depths = F.sequence(F.lit(1), F.size(F.split(folder, "/")))
    prefixes = F.transform(
        depths,
        lambda depth: F.call_function("substring_index", folder, F.lit("/"), depth),
    )
    return F.array_remove(prefixes, "")


def estimate_name_node_gb(num_files: Column) -> Column:
    return num_files / FILES_PER_GB
