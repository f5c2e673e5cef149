"""Tests for recursive file listing on real directories."""

from datetime import datetime, timedelta

import pytest

from clickyard.operators.file_costs import find_incomplete_writes
from clickyard.plans.upkeep import build_file_inventory
from clickyard.sources.inventory import list_all_files
from clickyard.sources.tables import FILE_LISTING, read_parquet_or_empty
from tests.helpers import assert_same_rows

FILE_SIZES = {
    "done/_SUCCESS": 0,
    "done/._SUCCESS.crc": 8,
    "done/day=a%2Fb é+[1]:/part-0.gz": 5,
    "done/day=a%2Fb é+[1]:/part-1.gz": 0,
    "failed/_temporary/0/_temporary/attempt_1/part-0": 7,
    "failed/.hidden/part-0": 3,
}


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "the lake%20"
    (root / "empty/folder").mkdir(parents=True)
    for name, size in FILE_SIZES.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(bytes(size))
    return root


@pytest.mark.parametrize("folders_per_step", [1, 1000])
def test_every_file_on_disk_is_listed(spark, tree, folders_per_step):
    def get_mtime(name: str) -> datetime:
        return datetime(1970, 1, 1) + timedelta(
            0, 0, (tree / name).stat().st_mtime_ns // 1000
        )

    listing = list_all_files(spark, [str(tree)], folders_per_step)
    assert (
        listing.dtypes
        == read_parquet_or_empty(spark, f"{tree}/absent", FILE_LISTING.schema).dtypes
    )
    expected = [
        (f"file:{tree}/{name}", str(tree), FILE_SIZES[name], get_mtime(name))
        for name in FILE_SIZES
    ]
    assert_same_rows(listing, expected)


def test_inventory_reports_directory_costs_and_incomplete_writes(spark, tree, tmp_path):
    done_dir, failed_dir, empty_dir = roots = [
        f"{tree}/{name}" for name in ("done", "failed/", "empty")
    ]
    costs = build_file_inventory(spark, roots, FILE_LISTING.path(str(tmp_path)))
    expected = [(done_dir, 4, 4e-6, 2, 1, 5, 1), (failed_dir, 2, 2e-6, 2, 2, 10, 0)]
    assert_same_rows(costs, [*expected, (empty_dir, 0, 0.0, 0, 0, 0, 0)])
    incomplete_writes = find_incomplete_writes(FILE_LISTING.read(spark, str(tmp_path)))
    assert_same_rows(
        incomplete_writes.drop("last_leftover_at"), [(failed_dir, False, 1, 1, 7)]
    )


def test_missing_directory_raises_file_not_found(spark, tree):
    with pytest.raises(FileNotFoundError, match="absent"):
        list_all_files(spark, [f"{tree}/absent"])
