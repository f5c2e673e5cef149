"""Window functions over groups of any size, up to a whole table.

A standard window processes each group in one task. This module range-partitions the rows into
roughly equal ranges, splitting large groups. The window runs within each range, and the first
group of each range is then adjusted by a carry from the preceding ranges. Only one row per range
is collected or broadcast. Ordering and stability follow :mod:`clickyard.operators.ordering`.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickyard.operators.ordering import RANGE_COL, range_partition
from clickyard.session import get_parallelism
from clickyard.workspace import materialize

_GROUP_START_COL = "_opens_group"
_GROUP_END_COL = "_ends_group"
_CARRY_COL = "_carry"


@dataclass(frozen=True)
class RunningFunction:
    """A window function and the rules for carrying its state across ranges.

    The carry is the result on a range's last row, or that row's ``hands_on`` column if specified.
    ``merge`` combines consecutive carries, and ``correct`` applies the result to the next range.
    """

    over: Callable[[WindowSpec], Column]
    merge: Callable[[Any, Any], Any]
    correct: Callable[[Column, Column], Column]
    hands_on: str | None = None


def running_row_number() -> RunningFunction:
    """Return a running function for the 1-based row number."""
    return RunningFunction(
        over=lambda window: F.row_number().over(window).cast("bigint"),
        merge=operator.add,
        correct=_null_safe_add,
    )


def running_sum(column: str) -> RunningFunction:
    """Return a cumulative sum that includes the current row and ignores nulls."""
    return RunningFunction(
        over=lambda window: F.sum(column).over(_cumulative_window(window)),
        merge=_make_null_safe(operator.add),
        correct=_null_safe_add,
    )


def running_max(column: str) -> RunningFunction:
    """Return a cumulative maximum that includes the current row and ignores nulls."""
    return RunningFunction(
        over=lambda window: F.max(column).over(_cumulative_window(window)),
        merge=_make_null_safe(_nan_safe_max),
        correct=F.greatest,
    )


def previous_value(column: str) -> RunningFunction:
    """Return a running function for the previous row's value, equivalent to ``lag``."""
    return RunningFunction(
        over=F.lag(column).over,
        merge=lambda _, current: current,
        correct=lambda own, carried: F.when(F.col(_GROUP_START_COL), carried).otherwise(
            own
        ),
        hands_on=column,
    )


def with_running_values(
    df: DataFrame,
    order_cols: Sequence[str],
    specs: Mapping[str, RunningFunction],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``specs`` as if over ``Window.partitionBy(by).orderBy(order_cols)``, for any group size."""
    window = Window.partitionBy(RANGE_COL, *by).orderBy(*order_cols)
    boundary_flags = {
        _GROUP_START_COL: F.row_number().over(window) == 1,
        _GROUP_END_COL: F.lead(RANGE_COL).over(window).isNull(),
    }
    # The window requires its own shuffle. Repartitioning by ID sends each range to a single task.
    partitioned = range_partition(df, [*by, *order_cols]).repartitionById(
        get_parallelism(df.sparkSession), RANGE_COL
    )
    partials = materialize(
        partitioned.withColumns(_apply_window(window, specs) | boundary_flags)
    )

    carry = F.col(_CARRY_COL)
    join_condition = [
        F.col(RANGE_COL) == F.col("_into"),
        *(F.col(key).eqNullSafe(carry[key]) for key in by),
    ]
    carries = _compute_carries(partials, specs, by).withColumnRenamed(
        RANGE_COL, "_into"
    )
    corrected_cols = {
        name: spec.correct(F.col(name), carry[name]) for name, spec in specs.items()
    }
    return (
        partials.join(F.broadcast(carries), join_condition, "left")
        .withColumns(corrected_cols)
        .drop(RANGE_COL, "_into", _CARRY_COL, *boundary_flags)
    )


def with_running_values_in_small_groups(
    df: DataFrame,
    order_cols: Sequence[str],
    specs: Mapping[str, RunningFunction],
    by: Sequence[str],
) -> DataFrame:
    """Add ``specs`` using a standard window. Cheaper, but each group must fit in one task."""
    return df.withColumns(
        _apply_window(Window.partitionBy(*by).orderBy(*order_cols), specs)
    )


def _compute_carries(
    partials: DataFrame, specs: Mapping[str, RunningFunction], by: Sequence[str]
) -> DataFrame:
    """Compute the group key and running values carried into each range after the first."""
    carry_cols = (
        F.col(spec.hands_on or name).alias(name) for name, spec in specs.items()
    )
    # Group keys come first in the struct, so the maximum is the last row of the range.
    last_row = F.max(F.struct(*by, *carry_cols)).alias(_CARRY_COL)
    last_rows = partials.filter(_GROUP_END_COL).groupBy(RANGE_COL).agg(last_row)

    summary = last_rows.toArrow()
    physical_schema = pa.schema(
        field.with_type(_to_physical_type(field.type)) for field in summary.schema
    )
    carries, carried = [], None
    for current_range, next_range in pairwise(
        summary.cast(physical_schema).sort_by(RANGE_COL).to_pylist()
    ):
        state = current_range[_CARRY_COL]
        if carried and all(_nan_safe_equals(carried[key], state[key]) for key in by):
            state |= {
                name: spec.merge(carried[name], state[name])
                for name, spec in specs.items()
            }
        carried = state
        carries.append({RANGE_COL: next_range[RANGE_COL], _CARRY_COL: carried})
    batch = pa.RecordBatch.from_pylist(carries, physical_schema).cast(summary.schema)
    return partials.sparkSession.createDataFrame(
        pa.Table.from_batches([batch]), last_rows.schema
    )


def _to_physical_type(data_type: pa.DataType) -> pa.DataType:
    """Map temporal types to their underlying integers, as Python datetimes end at year 9999."""
    if pa.types.is_struct(data_type):
        return pa.struct(
            field.with_type(_to_physical_type(field.type)) for field in data_type
        )
    if pa.types.is_temporal(data_type):
        return pa.int32() if data_type.bit_width == 32 else pa.int64()
    return data_type


def _apply_window(
    window: WindowSpec, specs: Mapping[str, RunningFunction]
) -> dict[str, Column]:
    return {name: spec.over(window) for name, spec in specs.items()}


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _null_safe_add(own: Column, carried: Column) -> Column:
    return F.coalesce(own + carried, own, carried)


def _make_null_safe(merge: Callable) -> Callable:
    def null_safe_merge(previous, current):
        if previous is None or current is None:
            return current if previous is None else previous
        return merge(previous, current)

    return null_safe_merge


def _nan_safe_equals(left, right) -> bool:
    """Test equality using Spark's grouping semantics, where NaN equals NaN."""
    return left == right or (_is_nan(left) and _is_nan(right))


def _nan_safe_max(left, right):
    """Return the maximum using Spark's ordering, where NaN is greater than any number."""
    return right if _is_nan(right) or right > left else left


def _is_nan(value) -> bool:
    return isinstance(value, float) and math.isnan(value)
