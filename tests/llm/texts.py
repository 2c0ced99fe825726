"""Made-up texts for the tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    choice = random.Random(seed).choice
    syllables = ["ba", "lo", "mi", "ter", "én", "ru", "sti", "ka"]
    text = " ".join(choice(syllables) + choice(syllables) + choice(syllables) for _ in range(words))
    return text.replace(" ", "\n", 1)


def odd_texts() -> list[tuple]:
    """(doc_id, text, lang, source): nulls, empty and very long texts, copies, repeated rows and ids."""
    passage = prose(99, 60)
    rows = [(n, prose(n, 80 + n), "en", f"s{n % 3}") for n in range(30)]
    rows += [(40, rows[3][1], "en", "s0"), (41, rows[3][1] + " end", "en", "s0"), rows[4], rows[4]]
    rows += [(50, f"one {passage} two", "de", None), (51, f"{passage}\tthree " + passage, None, "s1")]
    rows += [(60, None, "en", "s1"), (61, "", "en", "s2"), (62, " \n ", None, None), (None, "no id here", "en", "s1"), (None, None, None, None)]
    return [*rows, (63, "word", "en", "s1"), (64, prose(64, 9000), "en", "s2"), (60, "same id, other text", "en", "s1")]
