"""Test that the PartEnum join finds the same connected components as an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows
from tunelink.llm import linking, shards
from tunelink.llm.jaccard import drop_near_duplicates, similarity_components
from tunelink.llm.partenum import PartEnum


def brute_force_components(texts, threshold=Fraction(4, 5), width=5):
    """Return (index, shingle set size, component id, link count) for each text."""
    tokenized = [tuple(text.encode().lower().split()) for text in texts]
    sets = [
        {w[i : i + width] for i in range(max(len(w) - width + 1, bool(w)))}
        for w in tokenized
    ]
    components = np.arange(len(sets))
    link_counts = np.zeros(len(sets), int)
    for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            link_counts[[left_id, right_id]] += 1
            low, high = sorted(components[[left_id, right_id]])
            components[components == high] = low
    return list(
        zip(range(len(sets)), map(len, sets), components.tolist(), link_counts.tolist())
    )


def apply_random_edits(rng, original_tokens, num_edits):
    tokens = list(original_tokens)
    for _ in range(num_edits):
        pos = rng.randrange(len(tokens) + 1)
        tokens[pos : pos + rng.randint(0, 1)] = words(rng.random(), rng.randint(0, 1))
    return " ".join(tokens)


@pytest.fixture(scope="module")
def tangled():
    """Near-duplicate clusters straddling the threshold, a transitive chain, and shared boilerplate."""
    rng, texts = random.Random(1), []
    for seed, length in enumerate([1, 4, 5, 8, 9, 13, 30, 61, 140, 400]):
        texts += [
            apply_random_edits(rng, words(seed, length), n * length // 150)
            for n in range(6)
        ]
    texts += [
        apply_random_edits(rng, words(20, 120), rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [
        " ".join(words(21, 300)[start : start + 100]) for start in range(0, 200, 9)
    ]
    texts += [
        f"{prose(22, 60)} {prose(100 + n, rng.randint(4, 30))}" for n in range(60)
    ]
    texts += [texts[50].upper().replace(" ", "\n")] * 20
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_sets_at_threshold_share_required_signature_count(similarity):
    scheme = PartEnum(similarity, width=1)
    rng = random.Random(2)
    for trial in range(400):
        num_common = rng.randint(1, rng.choice([6, 40, 700]))
        num_differing = int(num_common / similarity) - num_common
        num_left_only = rng.choice(
            [0, num_differing // 2, rng.randint(0, num_differing)]
        )
        elements = [f"{trial}-{i}" for i in range(num_common + num_differing)]
        (sets,) = scheme.shingle_sets(
            [
                " ".join(elements[: num_left_only + num_common]),
                " ".join(elements[num_left_only:]),
            ]
        )
        signed = scheme.sign(sets)
        entry_signatures = np.split(
            signed.signatures, np.cumsum(signed.signatures_per_entry)[:-1]
        )
        entries, num_left_entries = (
            list(zip(map(set, entry_signatures), signed.needed)),
            signed.entries_per_set[0],
        )
        assert any(
            len(left & right) >= max(left_required, right_required)
            for left, left_required in entries[:num_left_entries]
            for right, right_required in entries[num_left_entries:]
        )


def test_link_counts_match_brute_force(spark, tangled, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_SETS", 16)
    result = similarity_components(
        make_documents(spark, tangled), 0.7, width=3, count_links=True
    )
    assert sorted(collect_rows(result)) == brute_force_components(
        tangled, Fraction(7, 10), width=3
    )


def test_near_duplicate_join_uses_linear_number_of_tiles(spark, monkeypatch):
    tile_counts = []
    original_compare = linking._compare

    def compare_spy(tiles, *args):
        tile_counts.append(tiles.count())
        return original_compare(tiles, *args)

    monkeypatch.setattr(linking, "BLOCK_SETS", 16)
    monkeypatch.setattr(linking, "_compare", compare_spy)
    docs = make_documents(spark, [f"{prose(3, 60)} {i}" for i in range(1600)])
    assert collect_rows(
        similarity_components(docs).select("component_id").distinct()
    ) == [(0,)]
    assert sum(tile_counts) <= 3 * 1600 / 16


def test_assigns_components_to_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    extra_docs = make_documents(
        spark, [(9, "KARI\tto"), (None, "kari to"), (9, "É"), (8, "é")]
    )
    assert_same_rows(
        collect_rows(
            similarity_components(
                docs.unionByName(extra_docs, allowMissingColumns=True)
            )
        ),
        [
            (0, 0, 0),
            (1, 0, 1),
            (2, 0, 2),
            (3, brute_force_components([prose(0, 150_000)])[0][1], 3),
        ]
        + [
            (4, 1, 4),
            (4, 1, 4),
            (9, 1, 4),
            (None, 1, 4),
            (None, 1, None),
            (9, 1, 9),
            (8, 1, 8),
        ],
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text, other_text = prose(5, 50), prose(6, 50)
    expected = [
        (2, f"{text} end"),
        (5, other_text),
        (7, None),
        (8, ""),
        (None, "alone"),
        (3, "another"),
    ]
    docs = with_clashing_columns(
        make_documents(spark, [(3, text), (None, text), (5, other_text), *expected])
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert_same_rows([row[:2] for row in collect_rows(result)], expected)


def test_empty_table_has_no_components(spark):
    assert similarity_components(make_documents(spark, [])).isEmpty()
