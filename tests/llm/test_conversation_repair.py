"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import itertools
import random
from functools import cache

from splitledger.llm.conversation_repair import repair_conversations, report_repairs

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        said = text.strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, audit and repaired turns of the best repair, by trying every edit."""
    fault = faults(turns)

    @cache
    def rest(i, last, inserts):
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        for role in ("user", "assistant") if inserts < 2 else ():
            if (last, role[0]) in NEXT and (found := rest(i, role[0], inserts + 1)):
                options.append((found[0] + 2, "I" + found[1], (f"{role}:", *found[2])))
        if i < len(turns):
            if found := rest(i + 1, last, 0):
                options.append((found[0] + 3, "D" + found[1], found[2]))
            for edit, role, cost in (("K", turns[i][1], 0), ("R", "user", 2), ("R", "assistant", 2)):
                if fault[i] not in ("blank", "duplicate") and (last, role[:1]) in NEXT and (found := rest(i + 1, role[0], 0)):
                    options.append((found[0] + cost + (fault[i] == "truncated"), edit + found[1], (f"{role}:{turns[i][2]}", *found[2])))
        return min(options) if options else None

    return rest(0, "", 0)


def conversations():
    rng = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "cut off", "", " \n", "Why? "]
    made = {0: [(1, "user", "Hello.")], 1: [(i, "user", f"{i}.") for i in range(60)], 2: [(1, "system", "Only this.")]}
    for c in range(3, 120):
        made[c] = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 8))]
    for turns in made.values():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
    return made


def test_equals_trying_every_edit(spark):
    made = conversations()
    rows = [(c, *t) for c, turns in made.items() for t in turns]
    random.Random(4).shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    reports = {r.conv_id: r for r in report_repairs(df).collect()}
    repaired = {c: [f"{r.role}:{r.text}" for r in sorted(g, key=lambda r: r.place)] for c, g in itertools.groupby(
        sorted(repair_conversations(df).collect(), key=lambda r: r.conv_id), lambda r: r.conv_id)}
    assert reports.keys() == made.keys()
    for c, turns in made.items():
        r, (cost, audit, want), fault = reports[c], cheapest(tuple(turns)), faults(turns)
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, hashlib.sha256("\n".join(want).encode()).hexdigest())
        assert repaired.get(c, []) == list(want)
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(fault.count, ("blank", "duplicate", "truncated")))
        numbers = {t[0] for t in turns} - {None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_state_is_carried_across_batches(spark):
    turns = [(1, i, "user" if i % 2 else "assistant", f"Turn {i}.") for i in range(1, 401)]
    df = spark.createDataFrame([*turns, (2, None, None, None)], "c int, turn int, role string, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = {r.c: r for r in report_repairs(df, key="c").collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found[1].audit == "K" * 400 and found[1].cost == found[1].gaps == 0
    assert (found[2].audit, found[2].blank) == ("D", 1)  # nulls count as one space


def test_table_without_rows(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert report_repairs(empty).count() == repair_conversations(empty).count() == 0
