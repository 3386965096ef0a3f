"""Small document tables for the tests of the corpus operators. All texts are made up."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(words)]


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared passages, very short and very long texts, nulls and odd spaces."""
    base, other = prose(1, 300), prose(2, 200)
    texts = [" ".join(base), " ".join(base), " ".join(base[:299] + ["end"]), " ".join(other), " ".join(other[:100] + prose(3, 100)),
             "\n".join(other[i : i + 9] and " ".join(other[i : i + 9]) for i in range(0, 200, 9)), None, "", " \t\n ", "one", "ONE", "one two three", "é x é",
             " ".join(prose(4, 20_000)), "ha " * 500, "x" * 5000]
    return [(i * 3 + 1, t, "en" if i % 3 else None, "s1" if i % 2 else None, len(t) if t else None) for i, t in enumerate(texts)]
