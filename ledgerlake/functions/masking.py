"""Masks for personal data shown to restricted readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import is_blank


def mask_name(c: Column | str) -> Column:
    """NULL if blank, else the first (untrimmed) character followed by ``***``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~is_blank(col), F.concat(F.substring(col, 1, 1), F.lit("***")))


def mask_email(c: Column | str) -> Column:
    """NULL stays NULL; no ``@`` gives ``INVALID_EMAIL``; otherwise the first
    character, ``***`` and everything from the last ``@`` on."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(F.instr(col, "@") == 0, F.lit("INVALID_EMAIL"))
        .otherwise(F.regexp_replace(col, r"(?s)^(.).*(@[^@]*)$", "$1***$2"))
    )
