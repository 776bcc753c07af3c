"""Column expressions shared by the jobs: trimming, parsing, keys, masks."""

from ledgerlake.functions.keys import record_hash, surrogate_key
from ledgerlake.functions.masking import mask_email, mask_name
from ledgerlake.functions.text import (
    is_blank,
    not_blank,
    parse_date,
    parse_decimal,
    parse_int,
    trim_ws,
)

__all__ = [
    "is_blank",
    "mask_email",
    "mask_name",
    "not_blank",
    "parse_date",
    "parse_decimal",
    "parse_int",
    "record_hash",
    "surrogate_key",
    "trim_ws",
]
