"""Small test corpora and reference implementations. All texts are synthetic."""

import random
import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENT_TYPES = {"doc_id": "bigint", "text": "string", "lang": "string"}
LONG_TEXT = " ".join(f"word{i % 40_000} the" for i in range(60_000))
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "digest size set_id elements group ids label rank row file posterior draw terms odd.`name".split()


def make_corpus(spark, records, types=DOCUMENT_TYPES):
    """Build a two-partition DataFrame from tuples, with an extra column for each of ``CONFLICTING_COLUMN_NAMES``."""
    return (
        make_df(spark, records, types)
        .repartition(2)
        .select("*", *(F.lit("extra").alias(n) for n in CONFLICTING_COLUMN_NAMES))
    )


def generate_near_duplicates(
    seed: int, num_originals: int, num_variants: int, vocabulary: list[str]
) -> list[str]:
    """Generate random texts of varying length, chains of near-duplicates derived from them, and exact duplicates."""
    rng = random.Random(seed)
    texts = [
        rng.choices(vocabulary, k=rng.choice((1, 3, 12, 34, 66, 130)))
        for _ in range(num_originals)
    ]
    for _ in range(num_variants):
        text = list(rng.choice(texts))
        edit_pos = rng.choice((0, len(text), rng.randrange(len(text))))
        text[edit_pos : edit_pos + rng.randint(0, 1)] = rng.choices(
            vocabulary, k=rng.randint(1, 2)
        )
        texts.append(text)
    texts += rng.choices(texts, k=num_variants // 5)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_similar_pairs(
    shingle_sets: dict[int, set], threshold: str
) -> list[tuple[int, int]]:
    non_empty = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in shingle_sets.items()
        if shingle_set
    ]
    min_similarity = Fraction(threshold)
    return [
        (a, b)
        for (a, x), (b, y) in combinations(non_empty, 2)
        if len(x & y) >= min_similarity * len(x | y)
    ]


def reference_connected_components(nodes, edges) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels
