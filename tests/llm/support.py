"""Synthetic test data and brute-force reference implementations of the corpus operators."""

import random
import re
from collections import Counter, defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "row id digest place members document first label kept number names mentions site columns"
    " size kind group node _part"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic sentences with almost no word bigram overlap between seeds."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=3)) + "." * (i % 9 == 8)
        for i in range(num_words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with the operators' internal column names, plus one with a dot in its name."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*INTERNAL_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        )
    )


def shingle_set(text: str, shingle_size: int) -> frozenset:
    words = [word.encode().lower() for word in re.findall(r"[^\x20\x09-\x0D]+", text)]
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def components_by_brute_force(
    texts: Mapping[int, str], shingle_size: int
) -> dict[int, int]:
    """Map each document to the smallest ID in its connected component, linking pairs with Jaccard similarity >= 0.8."""
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    components, inverted_index = {
        doc_id: doc_id for doc_id in shingle_sets
    }, defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            roots = components[doc_id], components[other_id]
            if (
                100 * overlap
                >= 80 * (len(shingles) + len(shingle_sets[other_id]) - overlap)
                and roots[0] != roots[1]
            ):
                components = {
                    node: min(roots) if root in roots else root
                    for node, root in components.items()
                }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return components
