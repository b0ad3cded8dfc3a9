"""Gatekeepers and dense circles against removing companies and peeling members one by one on small graphs."""

import random
from collections import defaultdict

import pytest

from snaplake.plans import circles

EDGES = [
    [("A", "B"), ("B", "C"), ("C", "D"), ("S", "S")],
    [("T", "X"), ("T", "Y"), ("X", "Z"), ("Y", "Z"), ("Z", "W"), ("W", "X")],
    [("R1", "R2"), ("R2", "R1"), ("R2", "R3"), ("TOP", "P"), ("P", "Q"), ("Q", "P"), ("R3", "Q"), ("U", "V"), ("V", "Z"), ("U", "Z")],
]


def random_pairs(seed, left, right, count):
    rng = random.Random(seed)
    return sorted({(rng.choice(left), rng.choice(right)) for _ in range(count)})


NODES = [f"C{i:02d}" for i in range(14)]
EDGES += [random_pairs(seed, NODES, NODES, 18) for seed in range(3)]


def with_chain(edges, nodes):
    """Nodes from which a way up among `nodes` ends at a company that nobody controls."""
    controlled = {b for a, b in edges if a != b}
    found = {n for n in nodes if n not in controlled}
    while more := {b for a, b in edges if a in found and b in nodes} - found:
        found |= more
    return found


def core(links, k):
    """What stays when members with fewer than k links are taken away until none is left."""
    links = {n: set(others) for n, others in links.items()}
    while weak := [n for n, others in links.items() if len(others) < k]:
        for n in weak:
            for other in links.pop(n):
                links.get(other, set()).discard(n)
    return links


def circle_of(links, start):
    found, todo = set(), [start]
    while todo:
        node = todo.pop()
        if node not in found:
            found.add(node)
            todo.extend(links[node])
    return found


@pytest.mark.parametrize("seed, ties", [(1, 12), (2, 40), (3, 60)])
def test_dense_circles_equal_direct_peeling(spark, seed, ties):
    # Persons and companies share some names, which must not tie them.
    pairs = random_pairs(seed, [f"N{i}" for i in range(12)], [f"N{i}" for i in range(6, 16)], ties)
    pairs += [(f"P{a}", f"M{b}") for a in range(4) for b in range(4)] + [("P0", "N6"), ("alone", "one")]
    links = defaultdict(set)
    for person, company in pairs:
        links[person, False].add((company, True))
        links[company, True].add((person, False))
    expected = {}
    for k in range(1, 12):
        left = core(links, k)
        for member in left:
            circle = circle_of(left, member)
            companies = [name for name, is_company in circle if is_company]
            expected[member] = (k, min(companies), len(circle) - len(companies), len(companies))
    rows = circles.dense_circles(spark.createDataFrame(pairs + pairs[:3], "person string, company string")).collect()
    assert len(rows) == len(expected) and {(r[0], r[1]): tuple(r[2:]) for r in rows} == expected
