"""Conversation repair against a search through all edits. All turns are made up for the tests."""

import random
import re
from hashlib import sha256
from itertools import product

from tillroll.llm.conversations import (
    BLANK, DUPLICATE, SOUND, TRUNCATED, apply_repairs, cheapest_edits, find_repairs, hash_conversations, order_turns,
)

SOUND_ROLES = re.compile("(s?(ua)+)?")


def by_brute_force(turns):
    """Least (cost, letters) over all edits with up to two turns inserted in each place."""
    best = []
    choices = [[("D", "", 4)] if fault in (BLANK, DUPLICATE) else
               [("D", "", 4)] + [(e, r, c + 3 * (fault == TRUNCATED)) for e, r, c in (("K", initial, 0), ("R", "u", 3), ("R", "a", 3))]
               for initial, fault in turns]
    inserted = [("", "", 0), ("I", "u", 3), ("I", "a", 3), ("II", "ua", 6), ("II", "au", 6)]
    for edits in product(*choices):
        for more in product(inserted, repeat=len(turns) + 1):
            cost = sum(e[2] for e in edits) + sum(m[2] for m in more)
            if cost > 4 * len(turns):
                continue
            steps = [more[0], *(s for pair in zip(edits, more[1:]) for s in pair)]
            if SOUND_ROLES.fullmatch("".join(s[1] for s in steps)):
                best.append((cost, "".join(s[0] for s in steps)))
    return min(best)


def test_edits_are_the_cheapest_and_come_first_in_the_alphabet():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("ssuuuaaat "), rng.choice([SOUND, SOUND, SOUND, BLANK, DUPLICATE, TRUNCATED])) for _ in range(rng.randint(0, 4))]
        assert cheapest_edits(turns) == by_brute_force(turns), turns


def test_blocks_do_not_change_the_edits():
    rng = random.Random(4)
    for n in (1, 7, 50, 300):
        turns = [(rng.choice("suuuaaat"), rng.choice([SOUND] * 4 + [BLANK, DUPLICATE, TRUNCATED])) for _ in range(n)]
        assert cheapest_edits(turns, 1) == cheapest_edits(turns, 5) == cheapest_edits(turns, 1000)


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there."), (1, 4, "assistant", "Good day!"),
    (2, 0, "user", "One."), (2, 1, "user", "One."), (2, 2, "assistant", " \n\t"), (2, 3, "assistant", "It breaks off"),
    (3, None, None, None), (3, None, "user", ""),
    (4, 5, "tool", "Found."), (4, 5, "tool", "Found."), (4, 6, "assistant", "x " * 50_000 + "!"),
    (5, 1, "user", "no "),
]


def repaired(spark, rows):
    ordered = order_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3))
    found = find_repairs(ordered)
    turns = apply_repairs(ordered, found)
    return {r["conv_id"]: r.asDict() for r in found.collect()}, turns


def test_faults_edits_and_repaired_turns(spark):
    found, turns = repaired(spark, ROWS)
    values = {k: tuple(v[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for k, v in found.items()}
    assert values == {
        1: (2, 0, 0, 0, 0, 0, "KKK"),
        2: (0, 1, 1, 1, 2, 11, "KDDK"),
        3: (0, 2, 0, 0, 1, 8, "DD"),
        4: (0, 0, 1, 0, 2, 7, "RDK"),
        5: (0, 0, 0, 1, 0, 4, "D"),
    }
    got = {}
    for r in turns.collect():
        got.setdefault(r["conv_id"], []).append((r["turn"], r["role"], r["text"]))
    assert got == {
        1: [(0, "system", "Be kind."), (1, "user", "Hello there."), (2, "assistant", "Good day!")],
        2: [(0, "user", "One."), (1, "assistant", "It breaks off")],
        4: [(0, "user", "Found."), (1, "assistant", "x " * 50_000 + "!")],
    }
    hashes = dict(hash_conversations(turns).collect())
    assert hashes == {k: sha256("\n".join(f"{r}:{t}" for _, r, t in v).encode()).hexdigest() for k, v in got.items()}


def test_no_turns(spark):
    found, turns = repaired(spark, [])
    assert found == {} and turns.count() == 0 and hash_conversations(turns).count() == 0
