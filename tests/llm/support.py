"""Synthetic corpus generators and reference implementations shared by the operator tests."""

import random
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "node",
    "row",
    "doc",
    "document",
    "line_numbers",
    "spans",
    "block",
    "count",
    "page",
    "weight",
    "key",
)

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "pu",
    "ra",
    "sé",
    "to",
    "vu",
    "ßi",
    "an",
    "or",
    "the",
    "ich",
    "gy",
    "wen",
]


def vocabulary(size: int, seed: int = 0) -> list[str]:
    """Generate ``size`` distinct synthetic words."""
    rng, words = random.Random(seed), {}
    while len(words) < size:
        words["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))] = None
    return list(words)


WORDS = vocabulary(2000)


def prose(chance: random.Random, n_words: int, words: Sequence[str] = WORDS) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    return " ".join(
        chance.choices(words, [1 / (rank + 2) for rank in range(len(words))], k=n_words)
    )


def replace_random_words(chance: random.Random, text: str, n_replacements: int) -> str:
    words = text.split(" ")
    for index in chance.sample(range(len(words)), n_replacements):
        words[index] = chance.choice(WORDS)
    return " ".join(words)


def create_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), DOC_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def brute_force_components(nodes: Iterable[Hashable], has_edge: Callable) -> dict:
    """Map each node to the smallest node in its connected component, using union-find over all pairs."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in combinations(parent, 2):
        if find(left) != find(right) and has_edge(left, right):
            min_root, max_root = sorted((find(left), find(right)))
            parent[max_root] = min_root
    return {node: find(node) for node in parent}
