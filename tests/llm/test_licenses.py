"""Test the banded LSH license search against a brute-force scan of every window and template."""

import random
import re

import pytest

from tests.llm.corpora import make_documents, make_edge_case_documents, prose, words
from tunelink.llm.license_notices import NOTICES
from tunelink.llm.licenses import LicenseScanner


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner()


def shingles(text):
    tokens = re.findall(r"\w+", text.lower())
    return list(zip(tokens, tokens[1:], tokens[2:]))


def test_banding_meets_min_collision_probability_for_every_template(scanner):
    for level, similarity in zip(scanner.levels, scanner.least_similarities):
        assert scanner.bandings[level].collision_probability(similarity) >= 0.9999


def test_distinguishes_similar_notices_at_any_offset(scanner):
    texts = [
        f"{prose(n, 3 * n)}\n# {text.upper()}\n{prose(n, n % 5)}"
        for n, (_, text) in enumerate(NOTICES)
    ]
    licenses, _ = scanner.scan_texts(texts)
    assert licenses == [[name] for name, _ in NOTICES]


def test_matches_include_offsets_and_containment(scanner):
    altered_notice = dict(NOTICES[:7])["MIT"].replace("any person", "anybody")
    text = f"😀 All rights reserved. {prose(1, 50)} {altered_notice}"
    _, ((reserved_match, mit_match),) = scanner.scan_texts([text])
    assert reserved_match == ("LicenseRef-All-Rights-Reserved", 1, 2, 21)
    assert (
        mit_match[0] == "MIT"
        and 0.8 < mit_match[1] < 1
        and text[mit_match[2] : mit_match[3]] == altered_notice
    )


def test_matches_equal_brute_force_around_the_threshold():
    rng = random.Random(1)
    templates = [
        (f"t{length}", prose(length, length, "bb"))
        for length in (3, 7, 12, 30, 90, 400)
    ]
    scanner, texts = LicenseScanner(templates), []
    for seed in range(300):
        notice_words = rng.choice(templates)[1].split()
        notice_words = [
            word if rng.random() > 0.06 else "changed" for word in notice_words
        ]
        texts.append(
            " ".join(
                [*words(seed, rng.randrange(200)), *notice_words, *words(0, seed % 7)]
            )
        )

    def contains_template(text, template, level):
        text_shingles = shingles(text)
        template_shingles = set(shingles(template))
        windows = (
            text_shingles[i : i + (4 << level)]
            for i in range(0, len(text_shingles), 1 << level)
        )
        return any(
            5 * len(template_shingles.intersection(window))
            >= 4 * len(template_shingles)
            for window in windows
        )

    expected = [
        [
            name
            for (name, template), level in zip(templates, scanner.levels)
            if contains_template(text, template, level)
        ]
        for text in texts
    ]
    assert 100 < sum(map(bool, expected)) < 270
    assert scanner.scan_texts(texts)[0] == expected


def test_notices_do_not_match_across_document_boundaries(scanner):
    assert scanner.scan_texts(["x All rights", "reserved y"]) == ([[], []], [[], []])


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark, scanner):
    docs = make_edge_case_documents(spark).replace(
        prose(0, 150_000), f"{prose(0, 150_000)} {NOTICES[0][1]}"
    )
    rows = scanner.scan(docs).drop("text").collect()
    assert [row.licenses for row in rows] == [[], [], [], ["Apache-2.0"], [], [], []]
    assert rows[0].label == "extra"
    assert scanner.scan(make_documents(spark, [])).isEmpty()


def test_rejects_templates_shorter_than_one_shingle():
    with pytest.raises(ValueError, match="at least 3 words"):
        LicenseScanner([("short", "two words")])


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("under a Creative Commons Attribution 4.0 International License", "CC-BY-4.0"),
        (
            "Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported",
            "CC-BY-NC-ND-3.0",
        ),
        (
            "see https://creativecommons.org/licenses/by-sa/2.5/ for details",
            "CC-BY-SA-2.5",
        ),
        ("see https://creativecommons.org/licenses/by-nc-sa/2.0/", "CC-BY-NC-SA-2.0"),
    ],
)
def test_distinguishes_creative_commons_licenses_by_terms_and_version(notice, name):
    licenses, _ = LicenseScanner().scan_texts(
        [f"{prose(1, 300)} {notice} {prose(2, 300)}"]
    )
    assert licenses == [[name]]
