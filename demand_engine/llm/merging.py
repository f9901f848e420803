"""Merging sorted runs of byte strings without comparing known prefixes again.

A run is front-coded: every string is stored as the length of the prefix that it
shares with the one before, and the rest. The merge is a tournament whose losers
keep the length of the prefix that they share with the winner. Of two strings
that share unequal lengths with the last one put out, the longer shared one comes
first; only at equal lengths are bytes compared, from there on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in the first ``known`` bytes."""
    step, end = 8, min(len(a), len(b))
    while known < end and a[known:known + step] == b[known:known + step]:
        known += step
        step *= 2
    known = min(known, end)
    high = min(known + step, end)
    while known < high:
        middle = (known + high + 1) // 2
        if a[known:middle] == b[known:middle]:
            known = middle
        else:
            high = middle - 1
    return known


def encode_run(strings: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared lengths and rests of sorted strings."""
    shared = [shared_prefix(a, b) for a, b in zip([b"", *strings], strings)]
    return shared, [s[n:] for s, n in zip(strings, shared)]


def decode_run(shared: Iterable[int], rests: Iterable[bytes]) -> Iterator[tuple[bytes, int]]:
    last = b""
    for n, rest in zip(shared, rests):
        last = last[:n] + rest
        yield last, n


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """(run, string, length shared with the string before) in sorted order; equal strings in any order."""
    width = 1 << max(len(runs) - 1, 0).bit_length()
    heads: list[bytes | None] = [None] * width
    losers, known = [0] * width, [0] * width

    def play(node: int, i: int, n: int) -> tuple[int, int]:
        """The stored loser meets string i (sharing n bytes with the last output); returns the winner."""
        j, m = losers[node], known[node]
        a, b = heads[i], heads[j]
        if b is None or a is not None and n > m:
            return i, n
        if a is None or n < m:
            losers[node], known[node] = i, n
            return j, m
        both = shared_prefix(a, b, n)
        if a[both:both + 1] <= b[both:both + 1]:
            known[node] = both
            return i, n
        losers[node], known[node] = i, both
        return j, m

    def build(node: int) -> tuple[int, int]:
        if node >= width:
            i = node - width
            heads[i] = next(runs[i], (None, 0))[0] if i < len(runs) else None
            return i, 0
        losers[node], known[node] = build(2 * node)
        return play(node, *build(2 * node + 1))

    best, shared = build(1)
    while heads[best] is not None:
        yield best, heads[best], shared
        heads[best], n = next(runs[best], (None, 0))
        node, i = (best + width) // 2, best
        while node:
            i, n = play(node, i, n)
            node //= 2
        best, shared = i, n
