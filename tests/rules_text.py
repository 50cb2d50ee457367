"""Plain-Python statements of the text rules, used as brute-force checks in tests."""

from __future__ import annotations

import regex

TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", regex.V1)
SPAN = regex.compile(r"\p{Han}+|[\p{L}\p{N}--\p{Han}]+", regex.V1)


def default_tokens(text: str) -> list[str]:
    return TOKEN.findall(text.lower())


def spans(text: str) -> list[tuple[int, str]]:
    lowered = text.lower()
    return [(m.start(), m.group()) for m in SPAN.finditer(lowered)]


def coarse(text: str, words: set[str]) -> list[str]:
    longest = max((len(w) for w in words), default=1)
    out = []
    for _, span in spans(text):
        if not regex.match(r"\p{Han}", span):
            out.append(span)
            continue
        i = 0
        while i < len(span):
            take = 1
            for n in range(min(longest, len(span) - i), 1, -1):
                if span[i : i + n] in words:
                    take = n
                    break
            out.append(span[i : i + take])
            i += take
    return out


def fine(text: str, words: set[str]) -> list[tuple[int, str]]:
    longest = max((len(w) for w in words), default=1)
    out = []
    for start, span in spans(text):
        if not regex.match(r"\p{Han}", span):
            out.append((start, span))
            continue
        covered = [False] * len(span)
        for i in range(len(span)):
            for n in range(1, min(longest, len(span) - i) + 1):
                if span[i : i + n] in words:
                    out.append((start + i, span[i : i + n]))
                    for k in range(i, i + n):
                        covered[k] = True
        for i, ch in enumerate(span):
            if not covered[i]:
                out.append((start + i, ch))
    return out


def kept_terms(text: str, words: set[str], stops: set[str], min_len: int = 2) -> list[str]:
    return [t for t in coarse(text, words) if t not in stops and len(t) >= min_len]


def tfidf(texts: list[str], words, stops, k=5):
    import math

    bodies = {t: kept_terms(t, words, stops) for t in texts}
    df: dict = {}
    for terms in bodies.values():
        for term in set(terms):
            df[term] = df.get(term, 0) + 1
    out = {}
    n = len(texts)
    for text, terms in bodies.items():
        title = text.split("\n", 1)[0]
        title_terms = kept_terms(title, words, stops)
        scores = []
        for term in set(terms):
            tf = terms.count(term) + 2 * title_terms.count(term)
            scores.append((round(tf * math.log(n / df[term]), 6), term))
        scores.sort(key=lambda x: (-x[0], x[1]))
        out[text] = scores[:k]
    return out


def textrank(text: str, words, stops, k=5, rounds=20):
    terms = kept_terms(text, words, stops)
    nodes = list(dict.fromkeys(terms))
    adj = {v: set() for v in nodes}
    for i in range(len(terms)):
        for d in range(1, 5):
            if i + d < len(terms) and terms[i] != terms[i + d]:
                adj[terms[i]].add(terms[i + d])
                adj[terms[i + d]].add(terms[i])
    s = {v: 1.0 for v in nodes}
    for _ in range(rounds):
        s = {v: 0.15 + 0.85 * sum(s[u] / len(adj[u]) for u in adj[v]) for v in nodes}
    ranked = sorted(((round(sc, 6), v) for v, sc in s.items()), key=lambda x: (-x[0], x[1]))
    return ranked[:k]


def summary(text: str, words, stops, k=3, rounds=20):
    import math
    import re as _re

    sents = [p.strip(" ") for p in _re.split("[。！？；!?\r\n]", text)]
    sents = [p for p in sents if p != ""]
    sets = [set(t for t in coarse(s, words) if t not in stops) for s in sents]
    n = len(sents)

    def sim(i, j):
        if not sets[i] or not sets[j]:
            return 0.0
        shared = len(sets[i] & sets[j])
        return shared / (math.log(len(sets[i]) + 1) + math.log(len(sets[j]) + 1))

    w = [[sim(i, j) if i != j else 0.0 for j in range(n)] for i in range(n)]
    out = [sum(w[j][kk] for kk in range(n) if kk != j) for j in range(n)]
    s = [1.0] * n
    for _ in range(rounds):
        s = [0.15 + 0.85 * sum(w[i][j] * s[j] / out[j] for j in range(n) if j != i and out[j] > 0 and w[i][j] > 0) for i in range(n)]
    ranked = sorted(((round(s[i], 6), i) for i in range(n)), key=lambda x: (-x[0], x[1]))
    return [(i, sents[i], sc) for sc, i in ranked[:k]]


def key_phrases(texts: list[str], words, stops, k=10, min_count=3):
    import math

    seqs = []
    for text in texts:
        toks = []
        for start, span in spans(text):
            if not regex.match(r"\p{Han}", span):
                toks.append((start, span))
                continue
            i = 0
            pieces = coarse(span, words)
            for piece in pieces:
                toks.append((start + i, piece))
                i += len(piece)
        seqs.append(toks)
    counts: dict = {}
    total = 0
    pairs: dict = {}
    for toks in seqs:
        for _, t in toks:
            counts[t] = counts.get(t, 0) + 1
            total += 1
        for i in range(len(toks) - 1):
            (sa, a), (sb, b) = toks[i], toks[i + 1]
            if a in stops or b in stops or len(a) < 2 or len(b) < 2 or sb != sa + len(a):
                continue
            left = toks[i - 1][1] if i > 0 else None
            right = toks[i + 2][1] if i + 2 < len(toks) else None
            pairs.setdefault((a, b), []).append((left, right))
    scored = []
    for (a, b), occ in pairs.items():
        if len(occ) < min_count:
            continue

        def h(values):
            c: dict = {}
            for v in values:
                c[v] = c.get(v, 0) + 1
            return -sum(x / len(values) * math.log(x / len(values)) for x in c.values())

        pmi = math.log(len(occ) * total / (counts[a] * counts[b]))
        score = pmi + min(h([l for l, _ in occ]), h([r for _, r in occ]))
        scored.append((round(score, 6), a + b, len(occ)))
    scored.sort(key=lambda x: (-x[0], x[1]))
    return [(i + 1, p, f, s) for i, (s, p, f) in enumerate(scored[:k])]
