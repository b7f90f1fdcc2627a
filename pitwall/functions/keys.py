"""Key material derived from natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_text(c: Column) -> Column:
    """Dates print as yyyy-MM-dd; everything else through a plain string cast."""
    return c.cast("string")


def key_seed(*cols: Column | str, sep: str = "_", null_text: str = "None") -> Column:
    """Join key parts with ``sep``, writing a missing part as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(_as_text(_col(c)), F.lit(null_text)) for c in cols])


def checksum_id(seed: Column | str, modulus: int = 1000) -> Column:
    """Sum of the Unicode code points of ``seed``, modulo ``modulus``.

    The text is walked one code point at a time with a higher-order ``aggregate``,
    so no Python runs per row.
    """
    s = _col(seed)
    positions = F.when(F.length(s) > 0, F.sequence(F.lit(1), F.length(s))).otherwise(
        F.array().cast("array<int>"))
    total = F.aggregate(positions, F.lit(0).cast("bigint"),
                        lambda acc, i: acc + F.ascii(F.substring(s, i, 1)).cast("bigint"))
    return (total % modulus).cast("int")


def json_key_text(*cols: Column | str) -> Column:
    """A compact JSON array of the key parts; nulls stay JSON null, dates print yyyy-MM-dd."""
    parts = F.array(*[_as_text(_col(c)) for c in cols])
    return F.to_json(parts, {"ignoreNullFields": "false"})


def hash_key(text: Column | str, hex_digits: int = 15) -> Column:
    """The first ``hex_digits`` hex digits of SHA-256 over the UTF-8 text, as a bigint."""
    digest = F.sha2(F.encode(_col(text), "UTF-8"), 256)
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("bigint")
