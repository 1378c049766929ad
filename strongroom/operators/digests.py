"""Reduce shuffle size by recomputing or packing hex digests.

Digests make up most of a vault row and do not compress in a shuffle. A digest derived from the
row's other columns is cheaper to recompute than to shuffle. Others are half the size as binary.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps a column name to the expression that computes it from the row's other columns.
DerivedColumns = Mapping[str, Column]

# The first byte of a packed digest identifies the encoding of the remaining bytes.
_HEX, _TEXT = b"\x00", b"\x01"


def repartition_by_bucket(
    df: DataFrame, bucket_by: Sequence[str], num_buckets: int, derived: DerivedColumns
) -> DataFrame:
    """Repartition to one partition per bucket, computing ``derived`` columns after the shuffle."""
    keys = (derived.get(name, F.col(name)) for name in bucket_by)
    repartitioned_df = df.drop(*derived).repartition(num_buckets, *keys)
    return repartitioned_df.withColumns(dict(derived)).select(*df.columns)


def pack_digests(
    df: DataFrame, digest_cols: Iterable[str], derived: DerivedColumns | None = None
) -> DataFrame:
    """Encode stored digests compactly: correct ``derived`` ones as null, non-derived as binary.

    :func:`unpack_digests` restores every value exactly, including corrupt and null ones. Packed
    digests that are not derived can replace the original strings as grouping and join keys.
    """
    derived = derived or {}

    def pack_digest(name: str) -> Column:
        digest = F.col(name)
        if name in derived:
            return F.when(~digest.eqNullSafe(derived[name]), F.array(digest))
        as_bytes = F.concat(F.lit(_HEX), F.unhex(digest))
        as_text = F.concat(F.lit(_TEXT), digest.cast("binary"))
        return F.when(F.lower(F.hex(F.unhex(digest))) == digest, as_bytes).otherwise(
            as_text
        )

    return df.withColumns({name: pack_digest(name) for name in digest_cols})


def unpack_digests(
    df: DataFrame, digest_cols: Iterable[str], derived: DerivedColumns | None = None
) -> DataFrame:
    """Restore the digest columns encoded by :func:`pack_digests`."""
    return df.withColumns(
        {name: _unpack_digest(name, derived or {}) for name in digest_cols}
    )


def repartition_packed(
    df: DataFrame,
    bucket_by: Sequence[str],
    num_buckets: int,
    digest_cols: Collection[str],
    derived: DerivedColumns,
) -> DataFrame:
    """Like :func:`repartition_by_bucket`, but preserve stored digests even if they are incorrect."""
    keys = (
        _unpack_digest(name, derived) if name in digest_cols else name
        for name in bucket_by
    )
    return unpack_digests(
        pack_digests(df, digest_cols, derived).repartition(num_buckets, *keys),
        digest_cols,
        derived,
    )


def _unpack_digest(name: str, derived: DerivedColumns) -> Column:
    packed = F.col(name)
    if name in derived:
        return F.when(packed.isNull(), derived[name]).otherwise(packed[0])
    content = F.substr(packed, F.lit(2))
    is_hex = F.substring(packed, 1, 1) == F.lit(_HEX)
    return F.when(is_hex, F.lower(F.hex(content))).otherwise(content.cast("string"))
