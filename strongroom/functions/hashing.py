"""Hashing convention for all hash keys and hashdiffs.

Values are cast to string, nulls become ``''`` and the results are concatenated with ``|``. Nothing
is trimmed, case-folded or escaped, so null and ``''`` collide, as do ``('a|b', 'c')`` and
``('a', 'b|c')``. Stored keys depend on this convention, so only the algorithm is configurable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGESTS = {"MD5": "md5({})", "SHA1": "sha1({})", "SHA256": "sha2({}, 256)"}
_HEX_DIGITS = {"MD5": 32, "SHA1": 40, "SHA256": 64}
_ALGORITHM_ALIASES = {"SHA2": "SHA256"}

ALGORITHMS = tuple(_DIGESTS)
DEFAULT_ALGORITHM = "MD5"


def resolve_algorithm(name: str) -> str:
    """Return the canonical algorithm name (``sha-1`` becomes ``SHA1``), or raise if unknown."""
    normalized = name.upper().replace("-", "")
    algorithm = _ALGORITHM_ALIASES.get(normalized, normalized)
    if algorithm not in _DIGESTS:
        raise ValueError(
            f"unknown hash algorithm {name!r}; choose from {', '.join(_DIGESTS)}"
        )
    return algorithm


def hash_input(columns: Sequence[str]) -> Column:
    """Return the concatenated string that is hashed for these columns."""
    return F.expr(_hash_input_sql(columns))


def hash_columns(columns: Sequence[str], algorithm: str = DEFAULT_ALGORITHM) -> Column:
    """Return the lowercase hex digest of the columns, in the given order. It is never null.

    Hashing business keys gives a hash key; hashing a satellite's payload gives its hashdiff.
    """
    return F.expr(hash_sql(columns, algorithm))


def hash_sql(columns: Sequence[str], algorithm: str = DEFAULT_ALGORITHM) -> str:
    """Return the Spark SQL equivalent of :func:`hash_columns`."""
    return _DIGESTS[resolve_algorithm(algorithm)].format(_hash_input_sql(columns))


def hash_set(column: str, algorithm: str = DEFAULT_ALGORITHM) -> Column:
    """Return an order-independent aggregate hash of a group's distinct hex digests.

    Two 60-bit slices of each digest are aggregated with XOR, which avoids collecting the group.
    """
    parts = (
        f"bit_xor(bigint(conv(substr(`{column}`, {pos}, 15), 16, 10)))"
        for pos in (1, 16)
    )
    input_sql = f"concat_ws('|', count(*), {', '.join(parts)})"
    return F.expr(_DIGESTS[resolve_algorithm(algorithm)].format(input_sql))


def zero_key(algorithm: str = DEFAULT_ALGORITHM) -> Column:
    """Return the all-zero hash key that represents a missing row in bridges and marts."""
    return F.lit("0" * _HEX_DIGITS[resolve_algorithm(algorithm)])


def _hash_input_sql(columns: Sequence[str]) -> str:
    if isinstance(columns, str) or not columns:
        raise ValueError("a hash needs a list of one or more columns")
    # Coalesce first, because concat_ws skips nulls along with their separators.
    exprs = [
        f"coalesce(cast(`{name.replace('`', '``')}` AS string), '')" for name in columns
    ]
    return exprs[0] if len(exprs) == 1 else f"concat_ws('|', {', '.join(exprs)})"
