"""Surrogate keys and change-detection hashes.

Both are 63 bits of an MD5 digest, the most a non-negative long holds: stable
across runs and engines, and a function of the input alone, so a key's surrogate
can be computed wherever the natural key is known instead of being looked up
with a join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _md5_63(text: Column) -> Column:
    """The first 32 bits of the digest, followed by the last 31 of the next 32."""
    digest = F.md5(text)
    high, low = (F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint") for start in (1, 9))
    return F.shiftleft(high, 31).bitwiseOR(low.bitwiseAND(F.lit(2**31 - 1)))


def surrogate_key(natural_key: Column | str) -> Column:
    """Non-negative 64-bit surrogate determined by the natural key alone."""
    col = F.col(natural_key) if isinstance(natural_key, str) else natural_key
    return _md5_63(col.cast("string"))


def record_hash(*columns: str) -> Column:
    """Fingerprint of the JSON form of the given business columns.

    NULL fields are kept in the JSON so ``('a', NULL)`` and ``(NULL, 'a')``
    hash differently.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})
    return _md5_63(payload)
