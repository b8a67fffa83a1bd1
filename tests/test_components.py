"""Connected components against a plain union-find, on made-up links."""

import random

from salesmart.operators.components import connected_components


def union_find(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {x: root(x) for x in list(parent)}


def found(spark, links, kind):
    rows = connected_components(spark.createDataFrame(links, f"a {kind}, b {kind}")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_paths_stars_and_odd_links(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:], strict=False))  # one long path in random order
    links += [(1000, 1000 + i) for i in range(1, 200)] + [(5000 + i, 4999) for i in range(50)]
    links += [(7, 7), (None, 3), (9000, None), (1000, 1001), (1001, 1000), (8000, 8000)]
    assert found(spark, links, "long") == union_find(links)


def test_random_text_nodes(spark):
    rng = random.Random(2)
    links = [(f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(260)]
    assert found(spark, links, "string") == union_find(links)


def test_no_links(spark):
    assert found(spark, [], "long") == {}
