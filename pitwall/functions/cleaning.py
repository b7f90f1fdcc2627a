"""Missing-value markers and typed reads from text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value: the extract's null marker, and the
# feed's placeholder for an absent optional field.
EXTRACT_NULL = "\\N"
FEED_NULL = "N/A"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def try_cast(c: Column | str, kind: str) -> Column:
    """Cast that yields null instead of failing when the value does not fit ``kind``."""
    return _col(c).try_cast(kind)


def blank_to_null(c: Column | str, markers: tuple[str, ...] = (EXTRACT_NULL, "")) -> Column:
    """Null when the text equals one of ``markers`` (by default ``\\N`` or empty)."""
    c = _col(c)
    return F.when(c.isin(*markers), F.lit(None).cast("string")).otherwise(c)


def contains_marker_to_null(c: Column | str, marker: str = EXTRACT_NULL) -> Column:
    """Null when the text is empty or contains ``marker`` anywhere."""
    c = _col(c)
    return F.when((c == "") | F.contains(c, F.lit(marker)), F.lit(None).cast("string")).otherwise(c)


def strip_quotes(c: Column | str) -> Column:
    """Remove every ``'`` character, the stray quoting found in numeric fields."""
    return F.replace(_col(c), F.lit("'"), F.lit(""))


def _decimal(c: Column) -> Column:
    # 20 integer digits cover every bigint; 18 fraction digits keep truncation exact.
    return try_cast(c, "decimal(38,18)")


def read_bigint(c: Column | str) -> Column:
    """A decimal number truncated toward zero ('45.0' reads 45); bad text is null.

    Plain integers take the cheap integer cast; only other text pays for the
    exact decimal parse.
    """
    c = _col(c)
    return F.coalesce(try_cast(c, "bigint"), try_cast(_decimal(c), "bigint"))


def read_int(c: Column | str) -> Column:
    """As :func:`read_bigint`, narrowed to int; out-of-range values are null."""
    c = _col(c)
    return F.coalesce(try_cast(c, "int"), try_cast(_decimal(c), "int"))


def read_double(c: Column | str) -> Column:
    """Any decimal number as a double; NaN, infinities and bad text are null."""
    c = _col(c)
    # Java also reads type suffixes and hexadecimal numbers: 5f, 21000d, 0x1p3.
    d = F.when(~reduce(Column.__or__, (F.contains(c.cast("string"), F.lit(x)) for x in "dDfFxX")), try_cast(c, "double"))
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def read_date(c: Column | str) -> Column:
    """A ``yyyy-M-d`` date with or without zero padding; impossible dates are null.

    Padded dates take the cheap cast; only other text pays for the parser.
    """
    c = _col(c)
    padded = try_cast(c, "date")
    return F.when(padded.cast("string") == c, padded).otherwise(F.try_to_date(c, "yyyy-M-d"))


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Round half away from zero (12.5 becomes 13, -12.5 becomes -13)."""
    return F.round(_col(c), scale)


def round_half_even(c: Column | str, scale: int = 3) -> Column:
    """Round to ``scale`` decimals with ties to even."""
    return F.bround(_col(c), scale)


STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_json(c: Column, opening: str) -> Column:
    """Whether a text is one valid JSON value that starts with ``opening``; keys may repeat.

    Read as the only element of an array, text that goes on after the first value is invalid.
    """
    whole = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(whole) == 1) & F.ltrim(F.translate(c, "\t\r\n", "   ")).startswith(opening), F.lit(False))


def is_json_object(c: Column | str, field: str | None = None) -> Column:
    """Whether a text is a valid JSON object, and ``field`` of it is an object too."""
    valid = _is_json(_col(c), "{")
    if field is None:
        return valid
    return valid & F.from_json(_col(c), f"{field} struct<_: string>", STRICT_JSON)[field].isNotNull()


def is_json_array(c: Column | str) -> Column:
    """Whether a text is a valid JSON array."""
    return _is_json(_col(c), "[")
