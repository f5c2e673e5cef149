"""Helpers for schemas, column references and controlling expression evaluation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def parse_schema(schema: str | StructType) -> StructType:
    """Parse a DDL string such as ``"id bigint, note string"``; return a StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def named(name: str) -> Column:
    """Reference a column by its exact name. ``col`` would treat a dot as struct field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def typed_literal(df: DataFrame, name: str, text: str | None) -> Column:
    """Build a literal of the column's type from a value that Spark has cast to string.

    Values collected only for use as literals are kept as strings so that Python's type and
    time zone conversions cannot alter them.
    """
    return F.lit(text).cast(df.schema[name].dataType.simpleString())


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without letting downstream filters re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the column's expression at every
    reference. It never inlines a generator, and a single-element ``explode`` is very cheap.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it, even inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
