"""Contact suggestions against plain Python, with low bounds so that busy accounts are treated as hubs."""

import random

import pytest

from larkspur.operators.contacts import contact_links, suggest_contacts


def _expected(threads, users, most):
    contacts = {}
    for a, b in threads:
        if a and b and a != b:
            contacts.setdefault(a, set()).add(b)
            contacts.setdefault(b, set()).add(a)
    out = set()
    for u in users:
        mine = contacts.get(u, set())
        common = {v: len(mine & contacts.get(v, set())) for v in users if v != u and v not in mine}
        best = sorted((-n, v) for v, n in common.items() if n)[:most]
        out |= {(u, v, -n, k) for k, (n, v) in enumerate(best, 1)}
    return out


def _got(spark, scratch, threads, users, most, hub_contacts):
    contact_links(spark.createDataFrame(threads, "uid1 string, uid2 string"), hub_contacts).write.parquet(f"{scratch}/links")
    links = spark.read.parquet(f"{scratch}/links")
    return {tuple(r) for r in suggest_contacts(links, spark.createDataFrame([(u,) for u in users], "uid string"), most).collect()}


@pytest.mark.parametrize("seed, hub_contacts", [(1, 3), (2, 5), (3, 100)])
def test_random_contacts(spark, scratch, seed, hub_contacts):
    rng = random.Random(seed)
    people = [f"u{i:02}" for i in range(40)]
    threads = [(rng.choice(people), rng.choice(people)) for _ in range(50)]
    threads += [("u00", p) for p in people[5:35]] + [(p, "u01") for p in people[15:]] + [("u03", None), (None, None)]
    users = people[:38]  # the last two write but have no account
    got = _got(spark, scratch, threads, users, 3, hub_contacts)
    assert got == _expected(threads, users, 3)


def test_no_threads(spark, scratch):
    assert _got(spark, scratch, [], ["a", "b"], 10, 3) == set()
