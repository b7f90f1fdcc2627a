"""Column expressions: cleaning, typed reads, duration parsing and key derivation.

Every function takes and returns ``Column`` objects built from built-in Spark
functions, so they stay inside whole-stage code generation.
"""

from pitwall.functions.cleaning import (
    blank_to_null,
    contains_marker_to_null,
    read_bigint,
    read_date,
    read_double,
    read_int,
    round_half_away,
    round_half_even,
    strip_quotes,
    try_cast,
)
from pitwall.functions.keys import checksum_id, hash_key, json_key_text, key_seed

__all__ = [
    "blank_to_null", "contains_marker_to_null", "try_cast", "read_bigint", "read_date", "read_double",
    "read_int", "round_half_away", "round_half_even", "strip_quotes",
     "checksum_id", "hash_key", "json_key_text", "key_seed",
]
