"""Test the partitioned Katz backoff model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tests.llm.corpora import make_documents, make_edge_case_documents
from tests.support import assert_same_rows, collect_rows
from tunelink.llm import katz, shards
from tunelink.llm.katz import KatzModel, Tokenized, good_turing_discounts


def generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.45))}" for _ in range(rng.randrange(40)))
        for _ in range(count)
    ]


def tokenize_texts(spark, texts):
    return Tokenized.of(make_documents(spark, texts))


def word_ngrams(text, order):
    tokens = ["start"] * (order - 1) + (text or "").encode().lower().split() + ["end"]
    return list(zip(*(tokens[offset:] for offset in range(order))))


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = []
        for length in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in word_ngrams(text, length)
            )
            counts_of_counts = Counter(counts.values())
            self.discounts.append(
                good_turing_discounts([counts_of_counts[n] for n in range(1, 7)])
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def seen(self, context):
        factors = self.discounts[len(context)]
        counts = self.followers[context]
        discounted = {
            word: n * factors[min(n, len(factors) - 1)] for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: mass / total for word, mass in discounted.items()}

    def weight(self, context):
        lower_order_mass = sum(
            self.probability(context[1:], word) for word in self.seen(context)
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        if not context:
            return 1 - sum(self.seen(()).values())
        return self.weight(context) * self.probability(context[1:], word)

    def row(self, doc_id, text):
        unigrams = self.followers[()]
        counts = [unigrams[word] for (word,) in word_ngrams(text, 1)]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        unigram_log_prob = sum(
            math.log10((count + 1) / smoothed_total) for count in counts
        )
        probs = (
            self.probability(ngram[:-1], ngram[-1])
            for ngram in word_ngrams(text, self.order)
        )
        return (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            unigram_log_prob,
            sum(map(math.log10, probs)),
        )


def test_discounts_match_hand_computed_values():
    # With k = 2, Good-Turing gives the ratios 0.6 and 0.75, and 3 * n3 / n1 is 0.45.
    assert good_turing_discounts([100, 30, 15]) == pytest.approx(
        [1, 0.15 / 0.55, 0.3 / 0.55, 1]
    )
    assert good_turing_discounts([100, 30, 15, 0]) == pytest.approx(
        [1, 3 / 11, 6 / 11, 1]
    )
    assert good_turing_discounts([1, 5, 9]) == good_turing_discounts([]) == [1]


@pytest.mark.parametrize("order, fan_out, hops", [(1, 3, 3), (2, 5, 2), (3, 100, 1)])
def test_scores_match_reference_model(spark, monkeypatch, order, fan_out, hops):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    monkeypatch.setattr(katz, "CHUNK_BYTES", 40_000)
    monkeypatch.setattr(katz, "MOST_WAVES", 2)
    monkeypatch.setattr(shards, "SHARD_RECORDS", 1000)
    training_texts = [*generate_zipf_texts(1, 900), *["always together"] * 9, None]
    texts = [*training_texts[::9], *generate_zipf_texts(2, 2000), "always apart", None]
    reference = ReferenceKatzModel(training_texts, order)
    assert all(len(factors) > 2 for factors in reference.discounts)
    model = KatzModel.fit(tokenize_texts(spark, training_texts), order=order)
    assert len(model.sharding.hops) >= hops
    expected = [reference.row(*doc) for doc in enumerate(texts)]
    assert_same_rows(collect_rows(model.score(tokenize_texts(spark, texts))), expected)


def test_reference_probabilities_sum_to_one_for_each_context():
    reference = ReferenceKatzModel(
        [*generate_zipf_texts(1, 300), *["always together"] * 9], 3
    )
    for context in [
        ("start", "start"),
        (b"w1", b"w2"),
        ("start", b"always"),
        (b"new", b"w1"),
    ]:
        words = [*reference.followers[()], b"unseen"]
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


def test_reloaded_model_matches_reference_on_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    rows = collect_rows(docs.select("doc_id", "text"))
    reference = ReferenceKatzModel([text for _, text in rows], 2)
    tokenized = Tokenized.of(docs)
    KatzModel.fit(tokenized).save(f"{tmp_path}/model")
    model = KatzModel.load(spark, f"{tmp_path}/model")
    assert_same_rows(
        collect_rows(model.score(tokenized)), [reference.row(*row) for row in rows]
    )


def test_model_fitted_on_empty_corpus_has_no_known_tokens(spark):
    model = KatzModel.fit(tokenize_texts(spark, []))
    assert model.score(tokenize_texts(spark, [])).isEmpty()
    assert collect_rows(model.score(tokenize_texts(spark, ["a b"]))) == [
        (0, 3, 0, 0, 0)
    ]
