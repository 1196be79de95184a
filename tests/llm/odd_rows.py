"""Small corpora made up for the tests, and plain Python versions of what the operators compute."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import xxhash

SYLLABLES = "ka lo mi ra tu ven sol dar fi que".split()
SPACES = re.compile(r"[\x20\x09-\x0D]+")
PUNCTUATION = re.compile(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def prose(rng: random.Random, n: int) -> str:
    """Invented words with some punctuation and lines."""
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + rng.choice([" "] * 9 + [", ", ".\n"]) for w in words).strip()


def documents(seed: int = 3) -> list[tuple]:
    """``doc_id, text, lang`` with copies, near copies, repeated rows, NULLs, and empty, blank and very long texts."""
    rng = random.Random(seed)
    rows = [(i, prose(rng, rng.choice([3, 40, 200, 400])), rng.choice(["en", "de", None])) for i in range(120)]
    rows += [(200 + i, rows[5][1], "en") for i in range(20)]
    rows += [(300 + i, rows[7][1] + " " + prose(rng, 1), "en") for i in range(20)]
    rows += [(400, None, None), (401, "", "en"), (402, " \t\n ", "en"), (403, "ÀÉ  x   naïve ÉTÉ  two", "fr"), (404, "a\n\na\nb\n b\nb", "en")]
    rows += [(405, "one word " * 9000, "en"), (406, prose(rng, 9000), "en"), (407, "x", "en"), (408, "### $$$ <|turn|> \\<| |> \\\\", "en")]
    rows += [rows[11], rows[11], (None, rows[12][1], "en"), (None, None, None)]
    return rows


def split(text: str | None, breaks=SPACES) -> list[str]:
    return [w for w in breaks.split(text or "") if w]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def rule_counts(text: str | None) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and repeated words."""
    words, seen, dup = split(text), set(), 0
    for line in (text or "").split("\n"):
        if split(line):
            dup += line in seen
            seen.add(line)
    at: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        at.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {i + j for starts in at.values() if len(starts) > 1 for i in starts for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(covered)


def contamination(text: str | None, benchmark: list[tuple]) -> tuple[int, int, list]:
    """Words, hit words and hit items of a document."""
    words, hit, items = split(lower(text), PUNCTUATION), set(), set()
    at: dict[tuple, list[int]] = {}
    sizes = {min(10, len(split(lower(t), PUNCTUATION))) for _, t in benchmark} - {0}
    for size in sizes:
        for i in range(len(words) - size + 1):
            at.setdefault(tuple(words[i : i + size]), []).append(i)
    for item, t in benchmark:
        own = split(lower(t), PUNCTUATION)
        size = min(10, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for start in at.get(tuple(own[i : i + size]), ()):
                hit.update(range(start, start + size))
                items.add(item)
    return len(words), len(hit), sorted(items, key=str)


def fingerprint(text: str | None) -> int:
    words = split(lower(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: list[int], distance: int) -> list[int]:
    """Component of each position by comparing all pairs of distinct values."""
    distinct = sorted(set(prints))
    root = {p: p for p in distinct}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(distinct):
        for b in distinct[:i]:
            if (a ^ b).bit_count() <= distance:
                root[find(a)] = find(b)
    return [find(p) for p in prints]


def crc(data: bytes) -> int:
    return zlib.crc32(data)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
