"""A brute-force, pure-Python model of the near-duplicate jobs, for tests.

It follows the written definitions directly: big-integer hash arithmetic,
``zlib`` CRC-32 and all-pairs loops. It is only meant for small inputs.
"""

from __future__ import annotations

import math
import zlib
from itertools import combinations

PRIME = 4294967311


def int32(v: int) -> int:
    v &= 0xFFFFFFFF
    return v - (1 << 32) if v >= 1 << 31 else v


def crc(text: str) -> int:
    return int32(zlib.crc32(text.encode("utf-8")))


def coefficients(n: int, seed: int = 4294967311) -> tuple[list[int], list[int]]:
    mult, mask = 0x5DEECE66D, (1 << 48) - 1
    state = [(seed ^ mult) & mask]

    def next32() -> int:
        state[0] = (state[0] * mult + 0xB) & mask
        return int32(state[0] >> 16)

    def next_long() -> int:
        v = ((next32() << 32) + next32()) & ((1 << 64) - 1)
        return v - (1 << 64) if v >= 1 << 63 else v

    def draw() -> list[int]:
        while True:
            values = [next_long() for _ in range(n)]
            if len(set(values)) == n:
                return values

    a = draw()
    return a, draw()


def minhash(x: int, a: int, b: int) -> int:
    v = (a * x + b) & ((1 << 64) - 1)
    v = v - (1 << 64) if v >= 1 << 63 else v
    r = abs(v) % PRIME
    return int32(r if v >= 0 else -r)


def parse_line(value: str | None, delimiter: str = " "):
    if value is None or delimiter not in value:
        return None
    tokens = [t for t in value.split(delimiter) if t != ""]
    if not tokens:
        return None
    return tokens[0], tokens[1:]


def line_corpus(rows, delimiter: str = " ") -> dict[str, list[str]]:
    """rows: dicts with value, ingested_at, batch_id, path, line_no."""
    best: dict[str, tuple] = {}
    for row in rows:
        parsed = parse_line(row["value"], delimiter)
        if parsed is None:
            continue
        key = (row["ingested_at"], row["batch_id"], row["path"], row["line_no"])
        if parsed[0] not in best or key > best[parsed[0]][0]:
            best[parsed[0]] = (key, parsed[1])
    return {i: words for i, (_, words) in best.items()}


def shingles(words: list[str], k: int) -> set[int] | None:
    if len(words) < k:
        return None
    return {crc(";".join(words[i : i + k])) for i in range(len(words) - k + 1)}


def signature(sh: set[int], a: list[int], b: list[int]) -> list[int]:
    return [min(minhash(x, aj, bj) for x in sh) for aj, bj in zip(a, b)]


def bands(sig: list[int], r: int) -> list[int]:
    n = math.ceil(len(sig) / r)
    out = []
    for band in range(n):
        values = sig[band * r : (band + 1) * r]
        out.append(crc("List(" + ", ".join(str(v) for v in [band] + values) + ")"))
    return out


def ordered(x: str, y: str) -> tuple[str, str]:
    bx, by = x.encode("utf-8"), y.encode("utf-8")
    return (x, y) if bx < by else (y, x)


class Model:
    def __init__(self, docs: dict[str, list[str]], k: int = 3, h: int = 100, r: int = 4):
        self.sets = {i: s for i, w in docs.items() if (s := shingles(w, k)) is not None}
        a, b = coefficients(h)
        self.sigs = {i: signature(s, a, b) for i, s in self.sets.items()}
        self.h, self.r = h, r

    def jaccard(self, t: float) -> dict[tuple[str, str], float]:
        out = {}
        for x, y in combinations(self.sets, 2):
            sx, sy = self.sets[x], self.sets[y]
            sim = len(sx & sy) / len(sx | sy)
            if sim >= t:
                out[ordered(x, y)] = sim
        return out

    def agreement(self, x: str, y: str) -> float:
        return sum(p == q for p, q in zip(self.sigs[x], self.sigs[y])) / self.h

    def minhash(self, t: float) -> dict[tuple[str, str], float]:
        out = {}
        for x, y in combinations(self.sigs, 2):
            sim = self.agreement(x, y)
            if sim >= t:
                out[ordered(x, y)] = sim
        return out

    def candidates(self) -> set[tuple[str, str]]:
        keyed: dict[tuple[int, int], list[str]] = {}
        for i, sig in self.sigs.items():
            for band, bucket in enumerate(bands(sig, self.r)):
                keyed.setdefault((band, bucket), []).append(i)
        out = set()
        for members in keyed.values():
            for x, y in combinations(sorted(set(members)), 2):
                out.add(ordered(x, y))
        return out

    def lsh(self, t: float) -> dict[tuple[str, str], float]:
        out = {}
        for x, y in self.candidates():
            sim = self.agreement(x, y)
            if sim >= t:
                out[(x, y)] = sim
        return out


def kept_lines(rows, delimiter: str = " ") -> dict[str, tuple]:
    """id -> ((ingested_at, batch_id, path, line_no), words) of each id's winning line."""
    best: dict[str, tuple] = {}
    for row in rows:
        parsed = parse_line(row["value"], delimiter)
        if parsed is None:
            continue
        key = (row["ingested_at"], row["batch_id"], row["path"], row["line_no"])
        if parsed[0] not in best or key > best[parsed[0]][0]:
            best[parsed[0]] = (key, parsed[1])
    return best


def components(pairs) -> dict[str, tuple[str, int]]:
    """Union-find over pairs: id -> (smallest id of its component, component size)."""
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str.encode)] = min(ra, rb, key=str.encode)
    groups: dict[str, list[str]] = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    out = {}
    for members in groups.values():
        low = min(members, key=str.encode)
        for m in members:
            out[m] = (low, len(members))
    return out
