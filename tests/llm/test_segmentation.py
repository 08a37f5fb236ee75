"""Sampled segmentations follow the exact distribution and decode to the original text."""

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import make_documents, make_edge_case_documents, prose
from tests.support import assert_same_rows, collect_rows, make_df
from tunelink.llm.lattice import DEFAULT_MODEL, Vocabulary
from tunelink.llm.segmentation import decode_pieces, sample_segmentations, sample_texts

ALPHA = 0.1


@pytest.fixture(scope="module")
def processor(tokenizer_dir):
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.load(os.path.join(tokenizer_dir, DEFAULT_MODEL))


def draw(vocabulary, texts, num_samples):
    """Return each text's samples as (pieces, log probability, log inclusion probability)."""
    keys = pa.array(np.random.default_rng(0).integers(-(2**63), 2**63, len(texts)))
    text_ids = pa.array(range(len(texts)))
    sample_text_ids, _, pieces, _, *scores, _ = sample_texts(
        vocabulary, num_samples, ALPHA, texts, keys, text_ids
    )
    samples_by_text = defaultdict(list)
    for text_id, *sample in zip(
        sample_text_ids.to_pylist(), map(tuple, pieces.to_pylist()), *scores
    ):
        samples_by_text[text_id].append(sample)
    return list(samples_by_text.values())


@pytest.fixture(scope="module")
def chances(vocabulary, processor):
    """Map every segmentation of a short text to its probability."""

    def list_segmentations(text):
        prefixes = (
            (processor.piece_to_id(text[:end]), end) for end in range(1, len(text) + 1)
        )
        in_vocab = [
            (piece, end) for piece, end in prefixes if not processor.is_unknown(piece)
        ]
        return (
            [
                (p, *tail)
                for p, end in in_vocab
                for tail in list_segmentations(text[end:])
            ]
            if text
            else [()]
        )

    weights = {
        pieces: math.exp(ALPHA * vocabulary.log_probabilities[list(pieces)].sum())
        for pieces in list_segmentations("▁the▁in")
    }
    return {
        pieces: weight / sum(weights.values()) for pieces, weight in weights.items()
    }


def test_oversized_sample_returns_each_segmentation_once(vocabulary, chances):
    (samples,) = draw(vocabulary, ["the in"], 100)
    assert len(samples) == len(chances) == 32
    assert {
        pieces: math.exp(log_prob) for pieces, log_prob, _ in samples
    } == pytest.approx(chances)
    assert {log_inclusion for *_, log_inclusion in samples} == {0}


def test_samples_without_replacement_with_unbiased_weights(vocabulary, chances):
    trials = draw(vocabulary, ["the in"] * 10_000, 4)
    first_counts, second_counts = (
        Counter(samples[rank][0] for samples in trials) for rank in range(2)
    )
    for pieces, prob in chances.items():
        second_prob = sum(
            p * prob / (1 - p) for other, p in chances.items() if other != pieces
        )
        for count, expected in (
            (first_counts[pieces], prob),
            (second_counts[pieces], second_prob),
        ):
            assert abs(count - len(trials) * expected) < 4.5 * math.sqrt(
                len(trials) * expected
            )
    weights = [
        math.exp(log_prob - log_inclusion)
        for samples in trials
        for _, log_prob, log_inclusion in samples
    ]
    assert sum(weights) / len(trials) == pytest.approx(1, abs=0.02)


@given(st.lists(st.text() | st.text("a ▁\n<s>😀"), min_size=1, max_size=4))
def test_samples_are_distinct_and_decode_to_original_text(vocabulary, texts):
    for text, samples in zip(texts, draw(vocabulary, texts, 3), strict=True):
        assert len({pieces for pieces, *_ in samples}) == len(samples)
        for pieces, *_ in samples:
            assert vocabulary.decode(
                np.array(pieces, int), np.array([len(pieces)])
            ) == [text]


def test_piece_ids_are_compatible_with_sentencepiece(spark, vocabulary, processor):
    text = "  Señor 梦\tsaid:  🦩 ok\n"
    (samples,) = draw(vocabulary, [text], 5)
    assert [processor.decode(list(pieces)) for pieces, *_ in samples] == [text] * 5
    piece_ids = [
        [1, *processor.encode(text), 2],
        None,
        [],
        [None, -1, 99_999, *processor.encode("a")],
    ]
    decoded = decode_pieces(
        make_df(spark, "piece_ids array<int>", zip(piece_ids)), vocabulary
    )
    assert [row.text for row in decoded.collect()] == [text, None, "", "a"]


def test_samples_depend_on_row_and_seed_but_not_partitioning(spark, vocabulary):
    docs = make_documents(spark, [prose(n % 10, 30) for n in range(20)])

    def collect_samples(df, seed):
        return sorted(collect_rows(sample_segmentations(df, vocabulary, seed=seed)))

    baseline = collect_samples(docs.coalesce(1), 0)
    assert (
        baseline == collect_samples(docs.repartition(7), 0) != collect_samples(docs, 1)
    )
    assert len({tuple(row[2]) for row in baseline}) == 40


def test_edge_case_rows_round_trip(spark, vocabulary):
    docs = make_edge_case_documents(spark)
    decoded = decode_pieces(sample_segmentations(docs, vocabulary), vocabulary)
    expected = [
        (doc_id, text or "", sample, True)
        for doc_id, text in collect_rows(docs.select("doc_id", "text"))
        for sample in ([1, 2] if text else [1])
    ]
    assert_same_rows(
        collect_rows(decoded.select("doc_id", "text", "sample", "round_trip")), expected
    )
    assert sample_segmentations(make_documents(spark, []), vocabulary).isEmpty()
