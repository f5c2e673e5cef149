"""Synthetic text generators and reference implementations for testing the operators."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

SYLLABLES = "ka lo mi nu pe ra si to vu zé ßa dö".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id value fingerprint bucket block root row count key line line_no doc _doc _outcome matches "
    "_matches copy copy_no _profile _shard _lane _rank _first group_size _salt score a.b"
).split()


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def with_typos(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "xyé"
) -> str:
    """Apply ``num_edits`` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        pos, (num_inserted, num_deleted) = rng.randint(0, len(text)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        text = (
            text[:pos] + num_inserted * rng.choice(alphabet) + text[pos + num_deleted :]
        )
    return text


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to the text, or to its closest substring if ``anywhere``."""
    row = [0] * (len(text) + 1) if anywhere else list(range(len(text) + 1))
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]


def reference_connected_components(nodes: Iterable, edges: Sequence[tuple]) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_clusters(values: dict, is_match: Callable) -> list[tuple]:
    """Compare all pairs and return (ID, minimum ID in its component, degree) for each ID."""
    edges = [
        (a, b) for a, b in combinations(values, 2) if is_match(values[a], values[b])
    ]
    roots = reference_connected_components(values, edges)
    return [(key, roots[key], sum(key in edge for edge in edges)) for key in values]
