"""A direct, quadratic ungapped aligner used only to check the distributed one."""

from __future__ import annotations


def reverse_complement(s: str) -> str:
    return s.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def align(genes: dict[str, str], reads: dict[str, str], word: int = 28) -> list[tuple]:
    out = []
    for g, gs in genes.items():
        index: dict[str, list[int]] = {}
        for i in range(len(gs) - word + 1):
            w = gs[i : i + word]
            if set(w) <= set("ACGT"):
                index.setdefault(w, []).append(i)
        for r, raw in reads.items():
            for strand, rs in (("+", raw), ("-", reverse_complement(raw))):
                diags = {i - j for j in range(len(rs) - word + 1) for i in index.get(rs[j : j + word], ())}
                for d in diags:
                    r_from, r_to = max(0, -d), min(len(rs), len(gs) - d) - 1
                    best = bs = be = bm = cur = cs = cm = 0
                    for k, j in enumerate(range(r_from, r_to + 1)):
                        a, b = gs[j + d], rs[j]
                        x = 1 if (a == b and a in "ACGT") else -3
                        if cur <= 0:
                            cur, cs, cm = x, k, 0
                        else:
                            cur += x
                        cm += x == 1
                        if cur > best:
                            best, bs, be, bm = cur, cs, k, cm
                    length = be - bs + 1
                    if best >= 80 and 100 * bm >= 97 * length:
                        a0, a1 = r_from + bs, r_from + be
                        s1, s2 = (a0 + 1, a1 + 1) if strand == "+" else (len(rs) - a0, len(rs) - a1)
                        out.append((g, r, round(100 * bm / length, 2), length, length - bm, 0,
                                    r_from + d + bs + 1, r_from + d + be + 1, s1, s2, best))
    return out


def smith_waterman(gene: str, read: str, match: int = 2, mismatch: int = -6, gap: int = -7) -> int:
    """Best local alignment score (doubled units) over the full matrix, no band."""
    best = 0
    prev = [0] * (len(gene) + 1)
    for i in range(1, len(read) + 1):
        cur = [0] * (len(gene) + 1)
        for j in range(1, len(gene) + 1):
            s = match if (gene[j - 1] == read[i - 1] and gene[j - 1] in "ACGT") else mismatch
            cur[j] = max(0, prev[j - 1] + s, prev[j] + gap, cur[j - 1] + gap)
            best = max(best, cur[j])
        prev = cur
    return best
