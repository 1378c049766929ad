"""Front coding and LCP-aware merging for sorted runs of byte strings sent through a shuffle.

See Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (IPDPS 2020). An entry
is a tuple whose first element is its string. A run pairs each entry with the length of its longest
common prefix (LCP) with the previous entry's string.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

Run = Iterator[tuple[int, tuple]]

INITIAL_COMPARE_BYTES = 16

# End-of-run sentinel. Its LCP is lower than any real entry's, so it loses every comparison.
_EXHAUSTED = (-1, ())


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Return the LCP length of two strings, assuming the first ``known`` bytes already match."""
    limit = min(len(a), len(b))
    step = INITIAL_COMPARE_BYTES
    while known < limit:
        end = min(known + step, limit)
        if diff_bits := int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end]):
            return end - (diff_bits.bit_length() + 7) // 8
        known, step = end, step * 8
    return limit


def front_code(entries: Iterable[tuple]) -> list[tuple]:
    """Sort the entries and encode each string as its LCP length and its remaining bytes."""
    encoded, previous = [], b""
    for entry in sorted(entries):
        lcp = common_prefix(previous, entry[0])
        previous = entry[0]
        encoded.append((lcp, previous[lcp:], entry[1:]))
    return encoded


def front_decode(encoded: Iterable[tuple]) -> Run:
    string = b""
    for lcp, remainder, payload in encoded:
        string = string[:lcp] + remainder
        yield lcp, (string, *payload)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge sorted runs with an LCP loser tree, which skips bytes already known to be equal.

    ``lcps`` holds the LCP of each node's loser with that node's winner. Along the path of the last
    emitted entry, the winner is that entry. Of two entries on the path, the one with the longer LCP
    therefore sorts first. Bytes are only compared on a tie, starting at the LCP offset.
    """
    if not runs:
        return
    lcps, entries = map(list, zip(*(next(run, _EXHAUSTED) for run in runs)))

    def compare_entries(a: int, b: int) -> tuple[int, int]:
        known_lcp = lcps[a]
        if known_lcp != lcps[b] or known_lcp < 0:
            return (a, b) if known_lcp > lcps[b] else (b, a)
        first, second = entries[a][0], entries[b][0]
        lcp = common_prefix(first, second, known_lcp)
        winner, loser = (
            (a, b) if first[lcp : lcp + 1] <= second[lcp : lcp + 1] else (b, a)
        )
        lcps[loser] = lcp
        return winner, loser

    n_leaves = len(runs)
    winners = [0] * n_leaves + list(range(n_leaves))
    losers = [0] * n_leaves
    for node in range(n_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_entries(
            winners[2 * node], winners[2 * node + 1]
        )

    min_run = winners[1]
    while lcps[min_run] >= 0:
        yield lcps[min_run], entries[min_run]
        lcps[min_run], entries[min_run] = next(runs[min_run], _EXHAUSTED)
        node = n_leaves + min_run
        while node := node // 2:
            min_run, losers[node] = compare_entries(min_run, losers[node])
