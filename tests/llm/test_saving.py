"""A saved model reproduces its original predictions when applied to unlabelled data."""

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import make_documents
from tests.support import assert_same_rows, collect_rows, make_df
from tunelink.llm import queries
from tunelink.llm.__main__ import main
from tunelink.llm.quality import QualityModel
from tunelink.llm.toxicity import ToxicityModel


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.quality_scores, "documents"),
        (queries.toxicity_scores, "documents"),
        (queries.document_languages, "documents"),
        (queries.language_model_scores, "documents"),
        (queries.page_texts, "pages"),
    ],
)
def test_saved_model_is_applied_without_retraining(
    spark, small_dir, tmp_path, query, table
):
    model_path = f"{tmp_path}/model"
    original_rows = collect_rows(query(spark, small_dir, model_path))
    input_df = spark.read.parquet(f"{small_dir}/{table}.parquet").drop("lang")
    ids = sorted(row[0] for row in original_rows)[:2]
    input_df.filter(col(input_df.columns[0]).isin(ids)).write.parquet(
        f"{tmp_path}/{table}.parquet"
    )
    main(
        [
            query.__name__,
            str(tmp_path),
            "--model",
            model_path,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    rerun_rows = collect_rows(spark.read.parquet(f"{tmp_path}/out"))
    assert_same_rows(
        [row[:5] for row in rerun_rows],
        [row[:5] for row in original_rows if row[0] in ids],
    )


def test_load_restores_model_and_rejects_wrong_model_type(spark, tmp_path):
    texts = ["kari to sen", "$$$ !!!"]
    labels = make_df(spark, "doc_id long, quality int", [(0, 1), (1, 0)])
    model = QualityModel.fit(make_documents(spark, texts), labels, steps=20)
    path = f"{tmp_path}/model"
    model.save(path)
    loaded_model = QualityModel.load(spark, path)
    assert list(loaded_model.score_texts(texts)[0]) == list(model.score_texts(texts)[0])
    with pytest.raises(ValueError, match="ToxicityModel"):
        ToxicityModel.load(spark, path)


def test_cli_rejects_model_option_for_query_without_model(tmp_path):
    with pytest.raises(SystemExit):
        main(["near_duplicate_groups", str(tmp_path), "--model", f"{tmp_path}/model"])
