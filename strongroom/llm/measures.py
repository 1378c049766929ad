"""Per-document text metrics used by the quality rules. All are exact and need no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from strongroom.llm.columns import array_sum, index_range, let, shingle

# ASCII whitespace that separates words, and symbols that indicate markup or noise.
SPACES = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"

REPEAT_WINDOW = 5


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(text, f"[{SPACES}]"), "")


def word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return F.length(F.array_join(words, "")).cast("bigint")


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))


def count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "bigint"
    )


def count_repeated_words(words: Column, length: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by a shingle of ``length`` words that occurs more than once.

    Candidates are found by sorting integers that pack a shingle's hash in the high bits and its
    position in the low bits. Only the candidates are sorted by text, to rule out hash collisions.
    """

    def encode_shingle(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(shingle(words, start, length)), 32) + start

    def decode_shingle(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            shingle(words, start, length).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        counts = F.transform(
            starts, lambda x, i: F.least(x - F.get(starts, i - 1), F.lit(length))
        )
        return array_sum(counts)

    keys = F.transform(index_range(F.size(words) - length + 1), encode_shingle)
    candidates = _filter_shared_prefix(keys, lambda key: F.shiftright(key, 32))
    duplicates = _filter_shared_prefix(
        F.transform(candidates, decode_shingle), lambda x: x["text"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _filter_shared_prefix(
    values: Column, get_prefix: Callable[[Column], Column]
) -> Column:
    """Return the array elements that share their prefix with another element."""

    def filter_adjacent_matches(ordered: Column) -> Column:
        def matches_neighbour(value: Column, i: Column) -> Column:
            before = get_prefix(F.get(ordered, i - 1))
            after = get_prefix(F.get(ordered, i + 1))
            return (get_prefix(value) == before) | (get_prefix(value) == after)

        return F.filter(ordered, matches_neighbour)

    return let(F.sort_array(values), filter_adjacent_matches)
