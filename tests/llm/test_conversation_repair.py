import hashlib
import heapq
import random

import pytest

from hourcast.llm import conversation_repair

WHITE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """The cheapest and then least list of edits, by trying them all in order of (cost, letters)."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.rstrip(WHITE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, kept = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return faults, cost, audit, list(kept)
        if (at, last) in done:
            continue
        done.add((at, last))
        for role in ("user", "assistant"):
            if role[0] in follows[last]:
                heapq.heappush(queue, (cost + 5, audit + "I", at, role[0], (*kept, (role, ""))))
        if at == len(turns):
            continue
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, kept))
        if faults[at] in ("", "truncated"):
            extra, (role, text) = 5 * (faults[at] == "truncated"), turns[at]
            if role and role[0] in follows[last]:
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], (*kept, (role, text))))
            for new in ("user", "assistant"):
                if new[0] in follows[last]:
                    heapq.heappush(queue, (cost + extra + 1, audit + "R", at + 1, new[0], (*kept, (new, text))))


def made_up(rnd):
    """Invented conversations with every kind of damage; the texts mean nothing."""
    rows = []
    for name in [*range(150), None]:
        for _ in range(rnd.choice((1, 2, 3, 5, 8, 13, 40))):
            role = rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rnd.choice(["Yes.", "No!", "Why? \n", "cut off", " ", "", None, f"Text {rnd.random()}.", f"{rnd.random()}. ", "é…"])
            rows += [(name, rnd.choice([None, *range(30)]), role, text)] * rnd.choice((1, 1, 1, 2, 4))
    return rows


@pytest.mark.parametrize("piece", [1 << 15, 4])
def test_repairs_are_the_cheapest_and_least(spark, monkeypatch, piece):
    monkeypatch.setattr(conversation_repair, "PIECE", piece)
    rows = made_up(random.Random(piece))
    table = spark.createDataFrame(rows, "id bigint, n bigint, who string, said string")
    report, repaired = conversation_repair.repair(table, "id", "n", "who", "said")
    reports = {r["conversation"]: r for r in report.collect()}
    digests = {r["conversation"]: r["sha256"] for r in conversation_repair.digests(repaired).collect()}
    after = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["place"], r["step"])):
        after.setdefault(r["conversation"], []).append((r["role"], r["text"]))
    assert set(reports) == {row[0] for row in rows}
    for name, got in reports.items():
        own = sorted(((n is not None, n or 0), role or "", text or "") for i, n, role, text in rows if i == name)
        turns = [(role, text) for _, role, text in own]
        faults, cost, audit, kept = cheapest(turns)
        numbers = [n for (known, n), *_ in own if known]
        initials = [role[:1] for role, _ in turns]
        assert (got["cost"], got["audit"], after.get(name, [])) == (cost, audit, kept)
        assert [got[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        if kept:
            assert digests.pop(name) == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
        assert got["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
    assert not digests


def test_no_turns(spark):
    report, repaired = conversation_repair.repair(spark.createDataFrame([], "id bigint, n bigint, who string, said string"), "id", "n", "who", "said")
    assert report.count() == repaired.count() == 0
