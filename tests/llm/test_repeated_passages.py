import random

import pytest

from hourcast.llm import repeated_passages


def by_definition(docs):
    seen, out = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            if string in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(string)
        runs, at = [], 0
        for piece in bytes(gone).replace(b"\0\1", b"\0|\1").replace(b"\1\0", b"\1|\0").split(b"|"):
            if piece[:1] == b"\1":
                runs.append((at, len(piece)))
            at += len(piece)
        out[i] = bytes(b for b, g in zip(data, gone) if not g), runs
    return out


def made_up(rnd):
    """Invented texts that share passages, some with small changes."""
    words = ["lorem", "ipsum", "dolor", "sit", "größe", "no", "élan", "x"]
    prose = lambda n: " ".join(rnd.choice(words) + str(rnd.randrange(50)) for _ in range(n))
    passages = [prose(rnd.randrange(5, 60)) for _ in range(12)]
    docs = []
    for i in range(150):
        parts = [rnd.choice(passages) if rnd.random() < 0.5 else prose(rnd.randrange(1, 30)) for _ in range(rnd.randrange(1, 7))]
        text = rnd.choice(["", " ", "\n"]).join(parts)
        if rnd.random() < 0.3 and text:
            cut = rnd.randrange(len(text))
            text = text[:cut] + "#" + text[cut + 1 :]
        docs.append((i * 7 - 100, text))
    docs += [(2000 + i, passages[0] + "!" + passages[1]) for i in range(40)]
    docs += [(3000, None), (3001, ""), (3002, "a" * 99), (3003, "a" * 100), (3004, "a" * 101), (3005, "ab" * 400), (3006, "é" * 120)]
    return docs + [(4000, prose(3000)), (4001, prose(10) + docs[3][1] * 3)]


@pytest.mark.parametrize("window, crowd", [(1 << 20, 50_000), (3000, 5)])
def test_removes_what_the_definition_removes(spark, monkeypatch, window, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "WINDOW", window)
    docs = made_up(random.Random(window))
    table = spark.createDataFrame([(i, text, 1) for i, text in docs], "id bigint, body string, kept int").repartition(6)
    found = {r["id"]: r for r in repeated_passages.remove_repeats(table, "id", "body").collect()}
    expected = by_definition(docs)
    assert len(found) == len(docs) and sum(bool(runs) for _, runs in expected.values()) > 50
    for i, (kept, runs) in expected.items():
        assert ([tuple(run) for run in found[i]["removed"]], bytes(found[i]["kept_"])) == (runs, kept), i


def test_odd_rows_and_none(spark):
    text = "one sentence that is long enough to count as a passage of its own, since it has more than a hundred bytes"
    rows = [(1, text), (1, text), (2, text), (None, text), (None, None)]
    out = repeated_passages.remove_repeats(spark.createDataFrame(rows, "id bigint, body string"), "id", "body").collect()
    assert sorted((r["id"] or 0, len(r["kept"])) for r in out) == [(0, 0), (0, len(text)), (1, len(text)), (1, len(text)), (2, 0)]
    assert repeated_passages.remove_repeats(spark.createDataFrame([], "id bigint, body string"), "id", "body").count() == 0
