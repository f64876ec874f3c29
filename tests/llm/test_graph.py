"""Connected components against a plain search."""

import random

import pytest

from macropanel.llm.graph import component_roots


def roots_by_search(links):
    around = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    roots = {}
    for node in sorted(around):
        waiting = [] if node in roots else [node]
        while waiting:
            at = waiting.pop()
            if at not in roots:
                roots[at] = node
                waiting += around[at]
    return roots


def random_links(seed):
    r = random.Random(seed)
    chain = [(i, i + 1) for i in range(1000, 1200)]
    star = [(5000, i) for i in range(4000, 6000)]  # one centre holds most links
    loose = [(r.randrange(10000, 13000), r.randrange(10000, 13000)) for _ in range(1200)]
    links = [(b, a) if r.random() < 0.5 else (a, b) for a, b in chain + star + loose]
    return links + links[:50] + [(7, 7), (None, 3), (4, None)]


@pytest.mark.parametrize("links", [[], [(1, 1)], [(-5, 3), (3, 9), (9, -5)], random_links(1), random_links(2)])
def test_roots_equal_a_plain_search(spark, links):
    found = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    got = {r.node: r.root for r in found if r.node != r.root}
    assert len(got) == len([r for r in found if r.node != r.root])
    assert got == {node: root for node, root in roots_by_search(links).items() if node != root}
