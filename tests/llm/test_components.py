"""Components of links against a plain search."""

import numpy as np

from cartlens.llm.components import components, contracted


def _smallest_reachable(links: list[tuple[int, int]]) -> dict[int, int]:
    near: dict[int, set[int]] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = start
                todo.extend(near[at])
    return found


def _links() -> list[tuple[int, int]]:
    rng = np.random.default_rng(5)
    chain = [(i, i + 1) for i in range(-40, 40)]
    return chain + [(int(a) + 100, int(b) + 100) for a, b in rng.integers(0, 400, (220, 2)) if a != b]


def test_contracted_links_keep_the_components():
    links = _links()
    a, b = contracted(*np.array(links, np.int64).T)
    assert dict(zip(a.tolist(), b.tolist())) == {k: v for k, v in _smallest_reachable(links).items() if k != v}


def test_components_over_many_partitions(spark):
    links = _links()
    table = spark.createDataFrame(links + links[:5] + [(7, 7)], "a long, b long").repartition(7)
    assert {r.id: r.root for r in components(table).collect()} == _smallest_reachable(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
