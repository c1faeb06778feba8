"""Name suggestions against all pairs, and merged monthly summaries against the deals themselves."""

import math
import random
from collections import defaultdict

from splitledger.jobs import accounts, refresh, reports
from splitledger.plans.names import suggest_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return " ".join(name.split()).lower()


def nearest(name, roster, most):
    found = defaultdict(list)
    for r in sorted(roster):
        if plain(r):
            found[edits(plain(name), plain(r))].append(r)
    best = min(found, default=most + 1)
    return (best, found[best]) if best <= most else (None, [])


def test_suggestions_equal_comparing_all_names(spark):
    rng = random.Random(6)
    roster = ["Ann Lee", "Ann  Lee", "Bo", "Zoë Núñez", "Jürgen \U0001f600", " ", "Max Mustermann"]  # made-up names
    names = {"ann lee ", "A", "", "  ", "Zoe Nunez", "x" * 500, "Ann Lee", " BO"}
    for r in roster:
        for _ in range(60):
            letters = list(r)
            for _ in range(rng.randrange(1, 4)):
                at = rng.randrange(len(letters) + 1)
                letters[at:at + rng.randrange(2)] = rng.choice(["", "e", "ë", "\U0001f600", " "])
            names.add("".join(letters))
    df = spark.createDataFrame([(n, 2) for n in names], "name string, uses long")
    people = spark.createDataFrame([(n,) for n in [*roster, None]], "name string")
    for most in (1, 2):
        got = {r.name: (r.distance, r.suggestions) for r in suggest_names(df, people, most).collect()}
        assert got == {n: nearest(n, roster, most) for n in names if plain(n) and n not in roster}


def test_names_of_the_forms(spark, odd):
    rows = reports.resolve_recruiter_names(spark, odd).collect()
    assert rows and len({r.name for r in rows}) == len(rows)
    assert any(r.distance == 0 for r in rows) and all((r.distance is None) == (not r.suggestions) for r in rows)


def test_merged_summaries_keep_their_bounds(spark, sf001):
    deals = defaultdict(list)
    for r in refresh.payout_history_by_year(spark, sf001).collect():
        if r.inv_date:
            deals[r.recruiter_name].append((r.inv_date.year * 12 + r.inv_date.month, r.candidate_name, float(r.commissionable_sales)))
    rows = accounts.recruiter_trailing_year(spark, sf001).collect()
    assert len(rows) == sum(len({m for m, *_ in d}) for d in deals.values())
    close = 0
    for r in rows:
        month = r.month.year * 12 + r.month.month
        held = [d for d in deals[r.recruiter_name] if month - 12 < d[0] <= month]
        fees, people = sorted(f for *_, f in held), len({c for _, c, _ in held if c is not None})
        n = len(fees)
        assert r.invoices == n and abs(r.est_candidates - people) <= max(2, 0.15 * people)
        close += abs(r.est_candidates - people) <= max(1, 0.05 * people)
        for q, fee in ((0.5, r.p50_fee), (0.9, r.p90_fee)):
            assert fees[max(1, math.floor((q - 0.01) * n)) - 1] <= fee <= fees[min(n, math.ceil((q + 0.01) * n)) - 1]
    assert close >= 0.95 * len(rows)
