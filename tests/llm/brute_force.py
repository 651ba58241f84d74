"""Plain Python versions of the corpus operators' exact results, for one text at a time."""

from __future__ import annotations

import re
from collections import Counter

PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SECRET = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def _valid(kind: str, m: re.Match) -> bool:
    digits = [int(d) for d in m[0] if d in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in m[0].split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(map(int, str(2 * d))) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return {
        "assign": lambda: len(m[2]) >= 12, "access": lambda: len(m[0]) >= 18, "hex": lambda: len(m[0]) >= 16
    }.get(kind, lambda: True)()


def spans(text: str | None, kinds: dict[str, str]) -> str:
    found = [
        (m.start(), place, m.end(), kind)
        for place, (kind, pattern) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "")
        if _valid(kind, m)
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def benchmark_overlap(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    own, hit, ids = words(text), set(), set()
    for item_id, item in items:
        parts = words(item)
        for i in range(max(1, len(parts) - 9) if parts else 0):
            window = parts[i : i + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    ids.add(str(item_id))
    return len(own), len(hit), sorted(ids)


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    parts = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = Counter(zip(parts, parts[1:], parts[2:]))
    repeated = {i + k for i, w in enumerate(zip(parts, parts[1:], parts[2:])) if windows[w] > 1 for k in range(3)}
    return len(parts), sum(map(len, parts)), len(
        re.findall(r"[#*$%&|<>]", text)
    ), len(lines) - len(set(lines)), len(repeated)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    own = words(text)
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def similarity(a: str | None, b: str | None) -> float:
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a and b else 0.0
