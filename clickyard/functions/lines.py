"""Format and parse feed lines: ``(2024-01-09 18:22:41.07,CId318,AddToCart,PId4410,23.49)``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyard.functions.events import TEXT_FIELDS

# Validate strings before casting: a failed cast is far more expensive than a failed regex match.
_DECIMAL_PATTERN = r"(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?"
_HEXADECIMAL_PATTERN = r"0[xX](\p{XDigit}++\.?\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"
_JAVA_DOUBLE_PATTERN = rf"\A[\x00- ]*+[+-]?(({_DECIMAL_PATTERN}|{_HEXADECIMAL_PATTERN})[dDfF]?|NaN|Infinity)[\x00- ]*+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?\z"
_BRACKETED_RECORD_PATTERN = r"\([^()]*+\)"
_DECIMAL_COMMA_PATTERN = r"\A((?:[^,]*+,){4}-?\d++),(\d++(?:E-?\d++)?\))\z"
_MILLIS_PRECISION_PATTERN = r"[^.]++\.(?:\d{0,2}[1-9]|0)"


def format_time(ts: Column) -> Column:
    """Format a timestamp with one to three fractional digits, trimming extra trailing zeros."""
    # The cast omits a zero fraction, so append ".0" as a fallback for the pattern.
    return F.regexp_extract(
        F.concat(ts.cast("string"), F.lit(".0")), _MILLIS_PRECISION_PATTERN, 0
    )


def format_price(price: Column) -> Column:
    """Format a price as the shortest string that round-trips to the same double.

    Before Java 19, a cast emits extra digits for some very large and very small values (2e23
    becomes 1.9999999999999998E23). Those are formatted with Spark's bundled Jackson instead.
    """
    formatter_class = F.lit("com.fasterxml.jackson.core.io.NumberOutput")
    shortest_repr = F.reflect(formatter_class, F.lit("toString"), price, F.lit(True))
    return F.when(~F.abs(price).between(1e-3, 1e15), shortest_repr).otherwise(
        price.cast("string")
    )


def format_line() -> Column:
    """Serialize an event as a feed line. Nothing is escaped, and nulls are written as ``null``."""
    fields = [format_time(F.col("ts")), *TEXT_FIELDS, format_price(F.col("price"))]
    body = F.concat_ws(",", *(F.coalesce(field, F.lit("null")) for field in fields))
    return F.concat(F.lit("("), body, F.lit(")"))


def has_line_break() -> Column:
    """Check whether any of an event's text fields contains a line break."""
    combined_text = F.concat_ws("", *TEXT_FIELDS)
    return combined_text.contains("\n") | combined_text.contains("\r")


def split_line(line: Column) -> Column:
    """Split a line into fields, dropping one parenthesis at each end and trailing empty fields.

    Return null if nothing remains.
    """
    prefix_len = line.startswith("(").cast("int")
    suffix_len = line.endswith(")").cast("int")
    # Parentheses are single bytes, so slice as binary to avoid the cost of counting characters.
    body = F.substring(
        line.cast("binary"),
        prefix_len + 1,
        F.octet_length(line) - prefix_len - suffix_len,
    )
    return F.split(F.nullif(F.rtrim(body.cast("string"), F.lit(",")), F.lit("")), ",")


def parse_price(text: Column) -> Column:
    """Parse a Java-format double; null if invalid. A plain cast would accept ``inf`` and ``nan``."""
    return F.when(text.rlike(_JAVA_DOUBLE_PATTERN), text.try_cast("double"))


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds; null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def extract_bracketed_records(line: Column) -> Column:
    """Extract every parenthesized substring that contains no nested parentheses."""
    return F.regexp_extract_all(line, F.lit(_BRACKETED_RECORD_PATTERN), 0)


def normalize_decimal_comma(record: Column) -> Column:
    """Replace a decimal comma in a bracketed record's price, so ``15,99`` becomes ``15.99``."""
    return F.regexp_replace(record, _DECIMAL_COMMA_PATTERN, "$1.$2")
