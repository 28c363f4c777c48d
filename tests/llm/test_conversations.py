"""Conversation repair against an exhaustive search, and odd rows."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from linewise.llm.conversations import audit_conversations, cheapest_edits, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def _search(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits of (initial, fault) turns, by trying all in order of cost and then letters."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, letters, at, roles = heapq.heappop(waiting)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, letters
        if not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        if len(roles) < len(turns) + 3:
            for role in "ua":
                heapq.heappush(waiting, (cost + 3, letters + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(waiting, (cost + 4, letters + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                heapq.heappush(waiting, (cost + extra, letters + "K", at + 1, roles + initial))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 3 + extra, letters + "R", at + 1, roles + role))


FAULTS = ["sound", "blank", "duplicate", "truncated"]


def _runs(turns: list[tuple[str, str]]) -> tuple[tuple[int, int], ...]:
    return tuple((4 * "suax".index(i) + FAULTS.index(f), 1) for i, f in turns)


@pytest.mark.parametrize("seed", range(150))
def test_cheapest_edits_match_a_search(seed):
    pick = random.Random(seed)
    turns = []
    while len(turns) < seed % 8:
        turn = (pick.choice("ssuuuaaax"), pick.choice([*FAULTS, "sound", "sound"]))
        turns += [turn] * pick.choice([1, 1, 3])
    turns = turns[:7]
    assert cheapest_edits(_runs(turns)) == _search(turns)


def test_long_runs_equal_single_turns():
    runs = ((4, 5), (8, 3_001), (4, 2_500), (11, 700))  # users, assistants, users, assistants cut short
    single = tuple((kind, 1) for kind, n in runs for _ in range(n))
    assert cheapest_edits(runs) == cheapest_edits(single)


# The chat turns below are made up for the tests.
CHAT = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there."), (1, 2, "assistant", "Hello!"),
    (2, 0, "user", "One."), (2, 1, "user", "Two"), (2, 4, "assistant", "Three."), (2, 5, "assistant", "Three."),
    (3, None, None, None), (3, 2, "", " \t"), (4, 7, "tool", "Data."), (None, 1, "user", "Lost?"), (None, 1, "user", "Lost?"),
]


def _chat(spark, rows=CHAT):
    return spark.createDataFrame([(*r, "extra") for r in rows], "conv_id bigint, turn int, role string, text string, audit string")


def test_audit_of_odd_conversations(spark):
    found = {r.conversation: r for r in audit_conversations(_chat(spark)).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found.keys() == {1, 2, 3, 4, None}
    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hi there.", "assistant:Hello!"))
    # The second turn is cut short (and costs 4 to delete), the last one repeats the one before.
    assert tuple(found[2])[1:] == (2, 0, 1, 1, 2, 8, "KDKD", sha("user:One.", "assistant:Three."))
    assert tuple(found[3])[1:] == (0, 2, 0, 0, 1, 8, "DD", sha())
    assert tuple(found[4])[1:] == (0, 0, 0, 0, 0, 4, "D", sha())
    assert (found[None].gaps, found[None].duplicate, found[None].audit, found[None].cost) == (0, 1, "KDI", 7)


def test_repaired_turns(spark):
    rows = [(r.conversation, r.place, r.edit, r.role, r.text) for r in repair_conversations(_chat(spark)).collect()]
    assert [r[1:] for r in sorted(r for r in rows if r[0] == 2)] == [(0, "K", "user", "One."), (1, "K", "assistant", "Three.")]
    assert not [r for r in rows if r[0] in (3, 4)]
    lost = [r[2:] for r in sorted((r for r in rows if r[0] is None), key=lambda r: r[1])]
    assert lost == [("K", "user", "Lost?"), ("I", "assistant", "")]


def test_a_long_conversation_among_many(spark):
    rows = [(c, t, ("user", "assistant")[t % 2], f"Turn {t}.") for c in range(40) for t in range(4 if c else 25_000)]
    found = audit_conversations(_chat(spark, rows).repartition(5)).collect()
    assert len(found) == 40 and {r.cost for r in found} == {0}
    assert next(r for r in found if r.conversation == 0).audit == "K" * 25_000


def test_empty_table(spark):
    assert audit_conversations(_chat(spark, [])).count() == 0 == repair_conversations(_chat(spark, [])).count()
