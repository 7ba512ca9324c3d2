"""Plain single-machine versions of the operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def simhash(text: str | None) -> int:
    words = WORD.findall(ascii_lower(text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict[int, int], radius: int = 4) -> dict[int, int]:
    """doc -> smallest doc reachable, comparing all pairs."""
    label = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[a] != label[b] and ((prints[a] ^ prints[b]) % 2**64).bit_count() <= radius:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


def without_repeats(docs: list[tuple[int, str | None]], size: int = 20) -> dict[int, tuple[int, int, str]]:
    """doc -> (words, removed words, digest of what is kept)."""
    seen: set[tuple[str, ...]] = set()
    out = {}
    for doc, text in sorted(docs):
        words = WORD.findall(text or "")
        gone: set[int] = set()
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone.update(range(i, i + size))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        out[doc] = len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()
    return out


def word_count_scores(docs: list[tuple[int, str | None]], train: set[int]) -> dict[int, tuple[int, int, int, float]]:
    """doc -> (tokens, known tokens, training tokens, add-one log10 probability)."""
    tokens = {d: [*WORD.findall(ascii_lower(t or "")), None] for d, t in docs}
    counts = Counter(w for d in train for w in tokens[d])
    total = sum(counts.values())
    below = total + len(counts) + 1
    return {
        d: (len(t), sum(counts[w] > 0 for w in t), total, sum(math.log10((counts[w] + 1) / below) for w in t)) for d, t in tokens.items()
    }


def repetition(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """(words, word characters, symbols, repeated lines, words in repeated 5-word windows, failed)."""
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    covered = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and _luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, ok) in rules.items() for m in re.finditer(pattern, text or "") if ok(m[0])]
