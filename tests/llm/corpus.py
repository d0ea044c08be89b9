"""Small made-up tables for the corpus tests, with nulls, copies, empty and long texts."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed: int = 3) -> dict[int, str | None]:
    """Documents by id: unrelated ones, exact and near copies, shared passages and odd texts."""
    draw = random.Random(seed)

    def prose(words: int) -> list[str]:
        return ["".join(draw.choices("abcdefgéß", k=draw.randint(2, 7))) for _ in range(words)]

    base, passage = prose(300), prose(70)
    found: list[str | None] = [" ".join(prose(draw.randint(60, 200))) for _ in range(25)]
    for changes in (0, 0, 1, 3, 6, 9, 12, 40):
        copy = list(base)
        for at in draw.sample(range(len(copy)), changes):
            copy[at] = "changed" + str(draw.random())
        found.append(" ".join(copy))
    found += ["\n".join([" ".join(prose(30)), " ".join(passage), " ".join(prose(40))]) for _ in range(6)]
    found += [None, "", "   \n", "one", "One", "two words", "two words", "a b c d", "A B\tc d", "x " * 120]
    found += [" ".join(prose(20_000)), "w" * 50_000, "a\x1cb  c d e", "\x00 nul \x7f"]
    draw.shuffle(found)
    return dict(enumerate(found))


def groups(ids, linked) -> dict:
    """The least id reachable from each id over pairs that are linked."""
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}
