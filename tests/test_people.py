"""Contacts that share addresses, against plain union-find over made-up contacts."""

from __future__ import annotations

import random

from docland.operators.components import connected_components, links_by_shared
from docland.plans import people
from docland.runtime import read_table


def _groups(pairs):
    """The smallest node of each node's group."""
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {x: root(x) for x in list(parent)}


def _found(spark, pairs):
    rows = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert len(rows) == len({r.node for r in rows})
    return {r.node: r.component for r in rows}


def test_long_chains_stars_and_random_graphs(spark):
    chosen = random.Random(1)
    chain = list(range(3000, 4500))
    chosen.shuffle(chain)
    pairs = list(zip(chain, chain[1:])) + [(10_000 + k, 9_999) for k in range(500)]
    pairs += [(chosen.randrange(1500), chosen.randrange(1500)) for _ in range(900)]
    pairs = [(a, b) for a, b in pairs if a != b]
    assert _found(spark, pairs) == _groups(pairs)


def test_a_common_address_gives_one_link_for_each_holder(spark):
    holders = spark.createDataFrame([(k, "info@example") for k in range(1000)] + [(k, f"{k // 2}@example") for k in range(990, 1100)],
                                    "id long, address string")
    links = links_by_shared(holders, "id", "address")
    assert links.count() <= 999 + 55
    assert len({r.component for r in connected_components(links).where("node < 1000").collect()}) == 1


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def _addresses(emails):
    return {e.value.strip().lower() for e in emails or [] if e is not None and e.invalid is False and e.value and "@" in e.value}


def test_clusters_and_merged_people_of_the_tables(spark, odd, sf001):
    for tables in (odd, sf001):
        contacts = read_table(spark, tables, "contact_docs").select("id", "emails").collect()
        of_contact, holders = {}, {}
        for row in contacts:
            of_contact.setdefault(row.id, set()).update(_addresses(row.emails))
        for contact, addresses in of_contact.items():
            for address in addresses:
                holders.setdefault(address, []).append(contact)
        groups = _groups([(c, c) for c in of_contact] + [(ids[0], other) for ids in holders.values() for other in ids])
        sizes = {p: list(groups.values()).count(p) for p in set(groups.values())}
        found = people.contact_identity_clusters(spark, tables).collect()
        assert sorted(map(tuple, found)) == sorted((c, p, sizes[p]) for c, p in groups.items())
        merged = people.contact_merge_people(spark, tables).collect()
        assert {r.person_id: r.contact_ids for r in merged} == {p: sorted(c for c in groups if groups[c] == p) for p in sizes}
        for row in merged:
            assert row.emails == sorted(set().union(*(of_contact[c] for c in row.contact_ids)))


def test_merged_fields_come_from_the_newest_contact_with_a_value(spark, tmp_path):
    # Made-up contacts of one person.
    email = [("a@x.example", True, False, None)]
    docs = [("i1", 1, "2025-01-03 00:00:00", email, "Ann", None, None, "Old", None, None, False),
            ("i2", 2, "2025-01-02 00:00:00", email, None, "Lee", 7, "New", "CEO", None, True),
            ("i3", 3, None, email, "Zoe", "Kay", 9, None, None, "lead", None)]
    spark.createDataFrame(docs, "_id string, id long, updatedAt string, emails array<struct<value string, isPrimary boolean, invalid boolean, "
                                "type string>>, firstName string, lastName string, owner_id long, company string, title string, stage string, "
                                "optedOut boolean").write.parquet(f"{tmp_path}/contact_docs.parquet")
    changes = [(2, "2025-01-04 00:00:00", 8, None, None, None, False, None)]
    spark.createDataFrame(changes, "id long, updatedAt string, owner_id long, company string, title string, stage string, optedOut boolean, "
                                   "_exported_at timestamp").write.parquet(f"{tmp_path}/contact_changes.parquet")
    row = people.contact_merge_people(spark, str(tmp_path)).collect()
    assert [tuple(r) for r in row] == [(1, [1, 2, 3], ["a@x.example"], "Ann", "Lee", 8, "Old", None, "lead", False)]
