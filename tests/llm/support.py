"""Synthetic text generators and reference implementations shared by the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame

SYLLABLES = "ba be di do fa gu ka ke li lo mi mu na ne po ra ri sa ti to vé zö".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with random tokens."""
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using union-find."""
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
