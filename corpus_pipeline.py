"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <data> <output>

The data directory holds ``documents``, ``labels`` and ``benchmark`` as Parquet. Each stage reads
the previous stage's output, and all but the last preserve the input schema. With ``--work-dir``
each filtering stage's output is saved, so an interrupted run resumes where it left off.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from tunelink.llm.decontamination import drop_contaminated
from tunelink.llm.jaccard import drop_near_duplicates
from tunelink.llm.language import UNDETERMINED, LanguageIdentifier
from tunelink.llm.lattice import Vocabulary
from tunelink.llm.quality import QualityModel
from tunelink.llm.queries import MIN_QUALITY_SCORE
from tunelink.llm.saving import load_or_build_table
from tunelink.llm.segmentation import sample_segmentations
from tunelink.scaling.scratch import materialize, release, scratch_scope
from tunelink.scaling.sizing import spread
from tunelink.session import create_session_builder
from tunelink.sources.tables import DataFolder

MIN_LANGUAGE_SHARE = 1 / 3


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score at least ``MIN_QUALITY_SCORE``.

    Null and blank texts are always dropped. If there are no labels to fit the model on, all other
    documents are kept.
    """
    model = QualityModel.fit(docs, DataFolder(spark, sf_dir).read("labels"))
    has_words = col("text").rlike(r"\S")
    if not model.is_fitted:
        return docs.filter(has_words)
    return _filter_documents(
        docs, model.score, has_words & (col("score") >= MIN_QUALITY_SCORE)
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least ``MIN_LANGUAGE_SHARE`` of their letters in one known language.

    Texts that are null or have no letters are always dropped. If no document has a ``lang``, all
    other documents are kept.
    """
    model = LanguageIdentifier.fit(docs)
    if model.languages == (UNDETERMINED,):
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known_language = (col("lang_pred") != UNDETERMINED) & (
        col("score") >= MIN_LANGUAGE_SHARE
    )
    return _filter_documents(docs, model.label, is_known_language)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(spread(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(spread(docs), DataFolder(spark, sf_dir).read("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample two distinct SentencePiece segmentations per document, verified by decoding."""
    return sample_segmentations(spread(docs), Vocabulary.load())


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir`` and return the last stage's output.

    Intermediate results are materialized as Parquet in the shared directory, so losing an executor
    does not recompute earlier stages. A stage's scratch tables are deleted as soon as it finishes.
    """
    *filters, (_, last_stage) = STAGES
    docs = DataFolder(spark, sf_dir).read("documents")
    superseded = []
    for _, stage in filters:
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), lasting=True)
        release(*superseded)
        superseded = [docs]
    return last_stage(spark, docs, sf_dir)


def resume(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but save each filtering stage's output to ``<work_dir>/<stage>``.

    Stages whose output already exists are skipped, so use a new ``work_dir`` for new data.
    """
    *filters, (_, last_stage) = STAGES
    docs = DataFolder(spark, sf_dir).read("documents")
    for name, stage in filters:
        with scratch_scope():
            docs = load_or_build_table(
                spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
            )
    return last_stage(spark, docs, sf_dir)


def _filter_documents(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on columns added by ``score_fn``, avoiding name collisions with the input columns."""
    packed_df = spread(docs).select("text", struct("*").alias("document"))
    return score_fn(packed_df).filter(condition).select("document.*")


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder of Parquet tables")
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--work-dir", help="the folder in which finished stages are kept"
    )
    args = parser.parse_args()
    job = partial(resume, work_dir=args.work_dir) if args.work_dir else run
    job(create_session_builder("corpus").getOrCreate(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
