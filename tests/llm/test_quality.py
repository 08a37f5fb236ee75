"""The attention network learns passage weights from document-level labels."""

import numpy as np
import pytest

from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
    words,
)
from tests.support import make_df
from tunelink.llm.quality import (
    AttentionPass,
    QualityModel,
    split_passages,
    initial_weights,
)


def make_corrupted_text(seed, length, start):
    """Generate synthetic prose with one corrupted span beginning at word index ``start``."""
    tokens = words(seed, length)
    tokens[start : start + 64] = [
        f"{word.upper()}$$$" for word in tokens[start : start + 64]
    ]
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        prose(n, 640) if n % 2 else make_corrupted_text(n, 640, 64 * (n % 9))
        for n in range(80)
    ]
    labels = make_df(spark, "doc_id long, quality int", [(n, n % 2) for n in range(80)])
    return QualityModel.fit(
        *map(with_clashing_columns, (make_documents(spark, texts), labels))
    )


def test_gradients_agree_with_finite_differences():
    rng = np.random.default_rng(0)
    weights = initial_weights(5, 4, seed=1) | {"output": rng.normal(size=4)}
    features = rng.normal(size=(7, 5))
    counts = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])

    def loss(name, step):
        scores = AttentionPass(
            weights | {name: weights[name] + step}, features, counts
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in (
        AttentionPass(weights, features, counts).gradients(labels).items()
    ):
        step = 1e-6 * rng.normal(size=gradient.shape)
        assert (loss(name, step) - loss(name, -step)) / 2 == pytest.approx(
            (gradient * step).sum()
        )


def test_passages_cover_the_whole_text():
    texts = ["", " " + prose(1, 129) + "\n", "one"]
    passages = split_passages(texts)
    assert passages.counts.tolist() == [1, 3, 1]
    spans = zip(np.repeat(texts, passages.counts), passages.starts, passages.ends)
    assert "".join(text[start:end] for text, start, end in spans) == "".join(texts)


def test_attention_finds_corrupted_passage_at_end_of_long_text(spark, model):
    texts = [prose(100, 3200), make_corrupted_text(101, 3200, 3136)]
    clean, corrupted = model.score(make_documents(spark, texts)).collect()
    assert clean.score > 0.9 and corrupted.score < 0.1
    assert corrupted.n_passages == 50
    assert texts[1][corrupted.focus.start : corrupted.focus.end].count("$$$") == 64


def test_scores_all_edge_case_rows(spark, model):
    rows = model.score(make_edge_case_documents(spark)).drop("text").collect()
    assert [row.doc_id for row in rows] == [0, 1, 2, 3, 4, 4, None]
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
    assert rows[0].score == rows[1].score and rows[4] == rows[5]
    assert rows[3].n_passages == 2344


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = make_documents(spark, [])
    model = QualityModel.fit(empty_df, make_df(spark, "doc_id long, quality int", []))
    assert not model.is_fitted and model.score(empty_df).isEmpty()
    assert model.score(make_documents(spark, ["any text"])).first().score == 0.5
