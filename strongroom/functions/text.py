"""Normalize business keys, email addresses and names.

For keys and emails, only ASCII letters and spaces are affected: ``upper`` and ``lower`` would also
case-fold other scripts and merge distinct values. Names are only used for fuzzy matching.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normal_key(column: str) -> Column:
    """Trim a business key and uppercase its ASCII letters."""
    return F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)


def normalize_email(column: str) -> Column:
    """Trim an email address and lowercase its ASCII letters; return null if it has no ``@``."""
    address = F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)
    return F.when(F.col(column).contains("@"), address)


def normalize_name(column: str) -> Column:
    """Lowercase a name and strip non-alphanumeric characters; return null if nothing remains."""
    return F.nullif(F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]", ""), F.lit(""))


def typo_variants(column: str) -> Column:
    """Return hashes of a name and its single-character deletions, or an empty array for null.

    Names that differ by one substitution, deletion, insertion or adjacent transposition share a
    variant, which turns fuzzy matching into an equi-join. Each variant is hashed as it is
    generated, so memory use is linear in the length of the name.
    """
    deletion_sql = f"overlay({column} PLACING '' FROM i FOR 1)"
    positions_sql = f"coalesce(sequence(1, length({column}) + 1), array())"
    return F.expr(f"transform({positions_sql}, i -> xxhash64({deletion_sql}))")
