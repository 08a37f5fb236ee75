"""Test script ranges, Viterbi decoding and mixed-language spans, using synthetic languages."""

import numpy as np
import pytest

from tests.llm.corpora import (
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from tests.support import collect_rows, make_df
from tunelink.llm.language import LanguageIdentifier, viterbi_decode

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 80, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    rows += [(90, "λόγος without a label", None), (91, None, "aa")]
    return LanguageIdentifier.fit(
        with_clashing_columns(make_df(spark, LABELLED_SCHEMA, rows))
    )


@pytest.mark.parametrize("penalty", [0, 7, 40, 5000])
def test_blocked_viterbi_matches_sequential_score(penalty):
    counts = np.array([0, 1, 47, 48, 49, 0, 700, 2])
    scores = np.random.default_rng(penalty).integers(-9, 10, (counts.sum(), 3))
    labels = viterbi_decode(scores, counts, penalty)
    offsets = np.cumsum(counts)[:-1]
    for doc_scores, path in zip(np.split(scores, offsets), np.split(labels, offsets)):
        best_scores = np.zeros(3)
        for word_scores in doc_scores:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        emission_score = doc_scores[np.arange(len(path)), path].sum()
        assert (
            emission_score - penalty * np.count_nonzero(np.diff(path))
            == best_scores.max()
        )


def test_detects_language_spans_in_mixed_text(spark, model):
    parts = {
        "aa": prose(100, 20),
        "bb": prose(101, 50, "bb"),
        "cc": prose(102, 1, "cc"),
    }
    text = " 😀 ".join(parts.values())
    row = model.label(make_documents(spark, [text])).first()
    assert [(span.lang, text[span.start : span.end]) for span in row.spans] == list(
        parts.items()
    )
    assert row.lang_pred == "bb"
    assert row.score == sum(map(str.isalpha, parts["bb"])) / sum(map(str.isalpha, text))


def test_switch_penalty_prevents_span_split_on_single_loanword(spark, model):
    docs = make_documents(spark, [f"{prose(103, 20)} lor {prose(104, 20)}"])
    assert [span.lang for span in model.label(docs).first().spans] == ["aa"]
    spans = model.label(docs, switch_penalty=1).first().spans
    assert [span.lang for span in spans] == ["aa", "bb", "aa"]


def test_unseen_words_fall_back_to_script_and_unknown_scripts_score_zero(spark, model):
    labelled_df = model.label(make_documents(spark, ["ЩЭЮ", "λόγος", "12 + 3 ́"]))
    assert collect_rows(labelled_df.select("lang_pred", "score")) == [
        ("cc", 1),
        ("aa", 0),
        ("und", 0),
    ]


def test_labels_all_edge_case_rows(spark, model):
    rows = model.label(make_edge_case_documents(spark)).collect()
    assert [row.lang_pred for row in rows] == ["und"] * 3 + ["aa"] * 4
    assert rows[0].spans == [] and rows[4] == rows[5] and rows[6].label == "extra"
    assert rows[3].spans == [(0, len(rows[3].text), "aa")]


def test_language_is_undetermined_without_training_labels(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    model = LanguageIdentifier.fit(empty_df)
    assert model.label(empty_df).isEmpty()
    assert model.label(make_documents(spark, ["any text"])).first()[2:4] == ("und", 0)
