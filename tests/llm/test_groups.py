"""Tests for the tiling and connected components used by the pairwise operators."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from brookmill.llm.links import find_min_component_ids
from brookmill.llm.tiles import TILE_KEY, assign_tiles
from tests.llm.support import connected_components, records
from tests.support import assert_rows, create_df


def test_connected_components_with_shuffled_chain_star_and_self_loops(spark):
    rng = random.Random(7)
    edges = [
        *pairwise(rng.sample(range(-20, 20), 40)),
        *((500, leaf) for leaf in range(100, 400)),
        (77, 77),
    ]
    expected = connected_components({node for edge in edges for node in edge}, edges)
    actual = find_min_component_ids(create_df(spark, edges * 2, "a bigint, b bigint"))
    assert_rows(
        actual, [(node, root) for node, root in expected.items() if node != root]
    )


@pytest.mark.parametrize("among_leading", [False, True])
def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(spark, among_leading):
    members = [(int(i > 90), i, i % 3 == 0) for i in range(100)]
    df = create_df(spark, members, "group bigint, id bigint, leading boolean")
    tiles = defaultdict(list)
    for row in records(assign_tiles(df, 10, among_leading=among_leading)):
        tiles[tuple(row[name] for name in TILE_KEY)].append(row)
    pair_counts = Counter(
        frozenset((a["id"], b["id"]))
        for (_, low, high), tile in tiles.items()
        for a, b in combinations(tile, 2)
        if low == high or a["block"] != b["block"]
    )
    expected = [
        (a, b)
        for a, b in combinations(members, 2)
        if a[0] == b[0] and 0 < a[2] + b[2] <= 1 + among_leading
    ]
    assert (
        pair_counts == {frozenset((a[1], b[1])): 1 for a, b in expected}
        and max(map(len, tiles.values())) < 35
    )
