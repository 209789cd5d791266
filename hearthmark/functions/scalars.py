"""Scalar SQL expressions for numbers, strings and timestamps."""

from hearthmark.functions.sql import text

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null. Adding zero normalizes -0.0 to 0.0 so equal values format identically."""
    return f"if(abs({value}) < double('inf'), {value} + 0D, NULL)"


def is_number(value: str) -> str:
    """Check whether a string is a plain, unpadded decimal. A cast would also accept ' 7', '7d' and 'NaN'."""
    return f"({value} RLIKE {text(_DECIMAL_PATTERN)})"


def to_number(value: str) -> str:
    return f"if({is_number(value)}, try_cast({value} AS DOUBLE), NULL)"


def percent(numerator: str, denominator: str) -> str:
    """Compute a percentage, returning null if the denominator is zero."""
    return f"try_divide(100D * ({numerator}), {denominator})"


def trim_whitespace(value: str) -> str:
    return f"btrim({value}, {text(WHITE_SPACE)})"


def unix_seconds(timestamp: str) -> str:
    """Convert a UTC ``TIMESTAMP_NTZ`` to fractional epoch seconds, regardless of the session time zone."""
    return f"double(CAST({timestamp} - {_EPOCH} AS DECIMAL(18, 6)))"


def time_bucket(timestamp: str, seconds: int) -> str:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return f"floor(bigint({timestamp} - {_EPOCH}) / {seconds})"


def time_bucket_start(bucket_index: str, seconds: int) -> str:
    """Return the start timestamp of the time bucket with the given index."""
    return f"({_EPOCH} + ({bucket_index}) * INTERVAL '{seconds}' SECOND)"
