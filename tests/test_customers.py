import random
from collections import Counter, defaultdict

import pytest

from larder.plans import customers
from larder.plans.reference_sql import reference_sql
from tests.oracle import assert_same_rows, data_dir

CUSTOMER = "customer_id long, first_name string, last_name string, email string"
ADDRESS = "address_id long, customer_id long, customer_city string, customer_state string"


JOBS = {
    "customer_duplicate_groups": customers.customer_duplicate_groups_job,
    "customer_profile": customers.customer_profile_job,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    assert_same_rows(JOBS[name](spark, tables), tables, reference_sql(name))


def groups(spark, people, addresses=()):
    found = customers.customer_duplicate_groups(
        spark.createDataFrame(people, CUSTOMER), spark.createDataFrame(list(addresses), ADDRESS))
    return {r.customer_id: (r.person_id, r.num_records) for r in found.collect()}


def test_long_chain_and_crowded_key(spark):
    # Records 2k and 2k + 1 share an e-mail, 2k + 1 and 2k + 2 a name and a place.
    chain = [(i, f"n{(i + 1) // 2}", "x", f" M{i // 2}@a ") for i in range(1000)]
    homes = [(i, i, "Town ", "ab") for i in range(1000)]
    crowd = [(5000 + i, None, None, "info@shop") for i in range(10_000)]
    alone = [(90_000, "", "x", ""), (90_001, "", "x", ""), (90_002, None, None, None)]
    homes += [(2000, 90_000, "town", "ab"), (2001, 90_001, "town", "ab"), (2002, 77, "gone", None)]
    random.Random(1).shuffle(chain)
    got = groups(spark, chain + crowd + alone, homes)
    assert Counter(got.values()) == {
        (0, 1000): 1000, (5000, 10_000): 10_000, (90_000, 1): 1, (90_001, 1): 1, (90_002, 1): 1}


def test_random_records_equal_union_find(spark):
    rng = random.Random(4)
    pick = lambda n: rng.choice([None, "", " ", *(f"v{i}" for i in range(n))])
    people = [(i, pick(12), pick(9), pick(250)) for i in range(400)]
    homes = [(i, rng.randrange(450), pick(6), pick(3)) for i in range(500)]
    parent = list(range(450))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    held = defaultdict(list)
    for i, _, _, email in people:
        held[email].append(i)
    for _, i, city, state in homes:
        if i < 400:
            held[people[i][1], people[i][2], city, state].append(i)
    for key, its in held.items():
        if all(part and part.strip() for part in (key if isinstance(key, tuple) else [key])):
            for i in its:
                a, b = sorted((root(i), root(its[0])))
                parent[b] = a
    sizes = Counter(root(i) for i in range(400))
    assert groups(spark, people, homes) == {i: (root(i), sizes[root(i)]) for i in range(400)}
