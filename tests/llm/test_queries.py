"""Tests for the built-in queries on the sample corpus (evaluated on held-out rows) and empty tables."""

import html
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, size, when

from tests.llm.corpora import write_corpus
from tests.support import collect_rows
from tunelink.llm import queries
from tunelink.llm.__main__ import main

CLASSIFICATION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
LEADING_COLUMNS = {
    queries.quality_scores: CLASSIFICATION_SCHEMA,
    queries.toxicity_scores: CLASSIFICATION_SCHEMA,
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.benchmark_contamination: "doc_id bigint, item_id bigint, containment double",
    queries.similar_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.language_model_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    ),
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.sampled_pieces: "doc_id bigint, sample int, piece_ids array<int>",
    queries.document_licenses: "doc_id bigint, licenses array<string>",
}


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_empty_input_returns_no_rows_with_expected_schema(
    spark, tmp_path, tokenizer_dir, query
):
    result = query(spark, write_corpus(tmp_path))
    assert ", ".join(map(" ".join, result.dtypes)).startswith(LEADING_COLUMNS[query])
    assert result.isEmpty()


@pytest.mark.parametrize(
    ("query", "predicted", "table", "label", "least_accuracy"),
    [
        (queries.quality_scores, "predicted", "labels", "quality", 0.97),
        (queries.toxicity_scores, "predicted", "labels", "toxic", 0.94),
        (queries.document_languages, "lang_pred", "documents", "lang", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, medium_dir, tmp_path, query, predicted, table, label, least_accuracy
):
    rows = sorted(query(spark, medium_dir).collect())
    true_labels = read_column_by_id(medium_dir, table, label)
    assert [row.doc_id for row in rows] == sorted(
        read_column_by_id(medium_dir, "documents", "text")
    )
    held_out = {
        row.doc_id: row[predicted]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    }
    assert len(held_out.items() & true_labels.items()) >= least_accuracy * len(held_out)

    for name in ("documents", "labels"):
        masked_df = spark.read.parquet(f"{medium_dir}/{name}.parquet")
        if name == table:
            masked_df = masked_df.withColumn(
                label, when(~col("doc_id").isin(*held_out), col(label))
            )
        masked_df.write.parquet(f"{tmp_path}/{name}.parquet")
    rerun_rows = sorted(query(spark, str(tmp_path)).collect())
    assert [row.score for row in rerun_rows] == pytest.approx(
        [row.score for row in rows]
    )


def test_page_texts_extracts_article_content(spark, small_dir):
    articles = {
        page_id: re.search("(?s)<article>(.*)</article>", markup)[1]
        for page_id, markup in read_column_by_id(small_dir, "pages", "html").items()
    }
    expected = {
        page_id: " ".join(html.unescape(re.sub("<.*?>", " ", body)).split())
        for page_id, body in articles.items()
    }
    assert (
        dict(
            collect_rows(queries.page_texts(spark, small_dir).select("page_id", "text"))
        )
        == expected
    )


def test_detects_licenses_only_in_documents_with_a_notice(spark, medium_dir):
    texts = read_column_by_id(medium_dir, "documents", "text")
    expected = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)sed under|rights reserved", text)
    }
    licensed_df = queries.document_licenses(spark, medium_dir).filter(
        size("licenses") > 0
    )
    assert {row.doc_id for row in licensed_df.collect()} == expected != set()


def test_language_model_counts_only_training_documents(spark, small_dir):
    texts = read_column_by_id(small_dir, "documents", "text")
    tokens_by_id = {
        doc_id: [*text.encode().lower().split(), "end"]
        for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens_by_id[doc_id]
    )
    expected = [
        (
            doc_id,
            doc_id in held_out,
            len(tokens),
            sum(map(counts.__contains__, tokens)),
            counts.total(),
        )
        for doc_id, tokens in sorted(tokens_by_id.items())
    ]
    rows = sorted(collect_rows(queries.language_model_scores(spark, small_dir)))
    assert [row[:5] for row in rows] == expected


def test_cli_writes_query_result(spark, small_dir, tmp_path):
    main(["benchmark_contamination", small_dir, "--output", f"{tmp_path}/out"])
    assert pq.read_table(tmp_path / "out").column_names == [
        "doc_id",
        "item_id",
        "containment",
    ]
