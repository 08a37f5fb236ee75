"""Each stage removes only the bad documents injected for it. All texts are synthetic."""

import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from tests.llm.corpora import prose, with_clashing_columns, words, write_corpus
from tests.support import assert_same_rows, collect_rows
from tunelink.llm.lattice import Vocabulary
from tunelink.llm.segmentation import decode_pieces

BENCHMARK_ITEM = prose(500, 25)
CLEAN_DOCS = [
    (n, prose(n, 60 + n, name), name) for n, name in enumerate(["aa", "bb"] * 15)
]
CLEAN_DOCS += [(None, prose(30, 70), "aa"), (31, prose(31, 40_000), None)]
BAD_DOCS_BY_STAGE = {
    "quality": [(100 + n, "$$$ ".join(words(n, 60)).upper(), "aa") for n in range(10)]
    + [(110, None, "aa"), (111, " ", None)],
    "language": [(200, prose(200, 80, "cc"), None)],
    "near_duplicates": [
        CLEAN_DOCS[3],
        (300, CLEAN_DOCS[4][1], "aa"),
        (301, f"{CLEAN_DOCS[6][1]} kari", "aa"),
    ],
    "decontamination": [
        (400, f"{prose(400, 90)} {BENCHMARK_ITEM} {prose(401, 90)}", "aa")
    ],
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=sum(BAD_DOCS_BY_STAGE.values(), CLEAN_DOCS),
        labels=[(n, 1) for n in range(20)]
        + [(100 + n, 0) for n in range(6)]
        + [(None, None)],
        benchmark=[(1, BENCHMARK_ITEM), (2, None)],
    )


def test_each_stage_removes_only_its_target_documents(
    spark, planted_dir, tmp_path, tokenizer_dir
):
    docs = with_clashing_columns(spark.read.parquet(f"{planted_dir}/documents.parquet"))
    *filters, (_, encode) = corpus_pipeline.STAGES
    remaining_bad_docs = dict(BAD_DOCS_BY_STAGE)
    expected_dtypes = docs.dtypes
    for name, stage in filters:
        stage(spark, docs, planted_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        del remaining_bad_docs[name]
        assert docs.dtypes == expected_dtypes
        assert_same_rows(
            [row[:3] for row in collect_rows(docs)],
            sum(remaining_bad_docs.values(), CLEAN_DOCS),
        )
    decoded = decode_pieces(encode(spark, docs, planted_dir), Vocabulary.load())
    assert_same_rows(
        collect_rows(decoded.select("doc_id", "text")),
        [row[:2] for row in CLEAN_DOCS] * 2,
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, planted_dir, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name, condition):
        return name, lambda _, docs, __: calls.append(name) or docs.filter(condition)

    doc_id = col("doc_id")
    first = make_stage("first", doc_id < 10)
    last = make_stage("last", doc_id > 5)
    failing = make_stage(
        "second", assert_true(doc_id < 9, "stopped by the test").isNull()
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first, failing, last])
    with pytest.raises(Exception, match="stopped by the test"):
        corpus_pipeline.resume(spark, planted_dir, str(tmp_path))
    corpus_pipeline.STAGES[1] = make_stage("second", doc_id % 2 == 1)
    result = corpus_pipeline.resume(spark, planted_dir, str(tmp_path))
    assert sorted(row.doc_id for row in result.collect()) == [7, 9]
    assert calls == ["first", "second", "second", "last"]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, tmp_path):
    rows = [(1, "some words"), (2, "1 + 2"), (3, ""), (4, None)]
    data_dir = write_corpus(tmp_path, documents=rows)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (_, stage), expected_ids in zip(corpus_pipeline.STAGES, ([1, 2], [1])):
        assert [
            row.doc_id for row in stage(spark, docs, data_dir).collect()
        ] == expected_ids


def test_empty_corpus_completes_and_leaves_one_table(
    spark, tmp_path, shared_dir, tokenizer_dir
):
    existing_tables = set(shared_dir.glob("*/rows"))
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
    assert len(set(shared_dir.glob("*/rows")) - existing_tables) == 1
