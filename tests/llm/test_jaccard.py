"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starledger.llm import jaccard
from starledger.llm.components import component_roots
from starledger.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from starledger.runtime import create_literal_df
from starledger.sources.scratch import Workspace
from tests.llm import corpus


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return components


def build_shingles_and_edges(
    rows, similarity: SimilarityConfig
) -> tuple[list[set], list[tuple]]:
    """Return each row's shingle set and the row index pairs that meet the similarity threshold."""
    shingle_sets = []
    for _, text in rows:
        words = [word.encode().lower() for word in corpus.split(text)]
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + similarity.width]) for i in starts})
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= similarity.percent * len(a | b)
    ]
    return shingle_sets, edges


def brute_force_components(rows, similarity: SimilarityConfig) -> Counter:
    shingle_sets, edges = build_shingles_and_edges(rows, similarity)
    expected = Counter()
    for index, component in find_connected_components(range(len(rows)), edges).items():
        ids = {rows[member][0] for member in component} - {None}
        expected[rows[index][0], len(shingle_sets[index]), min(ids, default=None)] += 1
    return expected


def make_near_duplicate_docs(seed: int) -> list[tuple]:
    """Generate edited copies, a chain of overlapping texts, shared boilerplate and edge cases."""
    rng = random.Random(seed)

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = list(words)
        for _ in range(n_edits):
            i = rng.randrange(len(words))
            words[i : i + rng.randrange(2)] = corpus.generate_words(
                rng, 1, vocabulary=3
            )
        return words

    texts, footer = [], corpus.generate_words(rng, 40)
    for length, n_copies in ((3, 5), (12, 20), (70, 150), (200, 30), (20_000, 2)):
        original = corpus.generate_words(rng, length)
        texts += [
            apply_random_edits(original, rng.randrange(1, 5)) for _ in range(n_copies)
        ]
    texts.append(corpus.generate_words(rng, 60))
    for _ in range(25):
        texts.append(texts[-1][5:] + corpus.generate_words(rng, 5))
    texts += [
        corpus.generate_words(rng, rng.randrange(3, 40)) + footer for _ in range(60)
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        texts[30].upper(),
        texts[30].replace(" ", "\n "),
        *texts[:40],
        *corpus.EDGE_CASE_TEXTS * 2,
    ]
    ids = rng.sample(range(-500, 500), len(texts))
    edge_case_rows = [
        (ids[50], texts[50]),
        (ids[50], texts[7]),
        (None, texts[9]),
        (None, "y"),
    ]
    return [*zip(ids, texts), *edge_case_rows]


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    rows = make_near_duplicate_docs(seed=1)
    result_df = jaccard_components(
        corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows), "size")
    )
    assert Counter(map(tuple, result_df.collect())) == brute_force_components(
        rows, SimilarityConfig()
    )


def test_returns_each_edge_once_with_exact_overlap(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 8)
    rows = make_near_duplicate_docs(seed=4)
    shingle_sets, edges = build_shingles_and_edges(rows, SimilarityConfig())
    degrees = Counter(index for edge in edges for index in edge)

    def get_class_id(index: int) -> int | None:
        duplicates = [
            i
            for i, s in enumerate(shingle_sets)
            if i == index or s and s == shingle_sets[index]
        ]
        return min({rows[i][0] for i in duplicates} - {None}, default=None)

    def build_expected_pair(left: int, right: int) -> tuple:
        ids = sorted(
            map(get_class_id, (left, right)), key=lambda x: (x is not None, x or 0)
        )
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union = len(shingle_sets[left] | shingle_sets[right])
        return *ids, overlap, union, overlap / union

    docs_df = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "class_id", "n_links"
    )
    members, pairs = (
        Counter(map(tuple, df.collect())) for df in jaccard_links(docs_df)
    )
    assert members == Counter(
        (doc_id, len(shingle_sets[i]), get_class_id(i), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    )
    first_indices = {shingle_sets.index(shingles) for shingles in shingle_sets}
    assert pairs == Counter(
        build_expected_pair(*edge) for edge in edges if first_indices.issuperset(edge)
    )
    assert len(pairs) > 100


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(1, 60), SimilarityConfig(2, 30)]
)
def test_finds_edges_between_non_leader_docs(spark, similarity):
    rng = random.Random(2)
    vocab_size = 30 if similarity.width == 1 else 9
    texts = [
        corpus.generate_words(rng, rng.randrange(1, 14), vocab_size) for _ in range(300)
    ]
    rows = list(enumerate(map(" ".join, texts)))
    expected = brute_force_components(rows, similarity)
    assert 20 < len({component for *_, component in expected}) < 290
    result_df = jaccard_components(corpus.create_documents_df(spark, rows), similarity)
    assert Counter(map(tuple, result_df.collect())) == expected


def test_keeps_one_full_row_per_component_with_inclusive_threshold(spark):
    rows = [
        (5, "a b c d e f g h"),
        (3, "a b c d e f g"),
        (3, "a b c d e f g"),
        (6, "a b c d e f"),
        (None, "A B C D E F"),
        (8, None),
        (9, None),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [3, 6, 8, 9]
    corpus.assert_conflicting_columns_preserved(deduplicated_df.collect())


def test_empty_input_produces_no_components_or_edges(spark):
    assert jaccard_components(corpus.create_documents_df(spark, [])).collect() == []
    assert [
        df.collect() for df in jaccard_links(corpus.create_documents_df(spark, []))
    ] == [[], []]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)


def test_finds_component_roots_for_chains_hubs_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (7, 7),
        (150, 199),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    with Workspace(spark) as workspace:
        roots = component_roots(
            create_literal_df(spark, edges, "a long, b long"), workspace
        ).collect()
    components = find_connected_components(range(300), edges)
    assert sorted(roots) == [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
