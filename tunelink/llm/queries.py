"""Predefined queries over a directory of corpus tables, each a function of ``(spark, data_dir)``.

Queries that train a model also accept a ``model_path``. If a model exists at that path, it is used
as is and no labels are needed; otherwise a new model is fitted and saved there.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, transform

from tunelink.llm.decontamination import find_contamination
from tunelink.llm.jaccard import similarity_components
from tunelink.llm.katz import KatzModel, Tokenized
from tunelink.llm.language import LanguageIdentifier
from tunelink.llm.lattice import Vocabulary
from tunelink.llm.licenses import LicenseScanner
from tunelink.llm.quality import QualityModel
from tunelink.llm.saving import load_or_fit_model, load_or_build_table
from tunelink.llm.segmentation import sample_segmentations
from tunelink.llm.toxicity import ToxicityModel
from tunelink.llm.training import held_out
from tunelink.llm.vector_search import is_finite_vector, top_k_by_inner_product
from tunelink.llm.wrappers import extract_main_text, induce_wrappers
from tunelink.scaling.sizing import spread
from tunelink.sources.tables import DataFolder

MIN_QUALITY_SCORE = 0.7
TOXICITY_THRESHOLD = 0.5


def quality_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score the quality of every document, training on 75% of the labels."""
    data = DataFolder(spark, data_dir)
    is_held_out = held_out(4, 2)
    docs = data.read("documents")

    def fit() -> QualityModel:
        return QualityModel.fit(docs, data.read("labels").filter(~is_held_out))

    model = load_or_fit_model(spark, model_path, QualityModel, fit)
    return model.score(_texts(docs)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        "n_passages",
        col("focus.start").alias("focus_start"),
        col("focus.end").alias("focus_end"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score the toxicity of every document, training on 80% of the labels."""
    data = DataFolder(spark, data_dir)
    is_held_out = held_out(5, 0)
    docs = data.read("documents")

    def fit() -> ToxicityModel:
        return ToxicityModel.fit(docs, data.read("labels").filter(~is_held_out))

    model = load_or_fit_model(spark, model_path, ToxicityModel, fit)
    return model.score(_texts(docs)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def document_languages(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Identify the language of every document and its spans, training on 75% of the documents."""
    docs = DataFolder(spark, data_dir).read("documents")
    is_held_out = held_out(4, 2)
    fit = partial(LanguageIdentifier.fit, docs.filter(~is_held_out))
    labelled = load_or_fit_model(spark, model_path, LanguageIdentifier, fit).label(
        _texts(docs)
    )
    return labelled.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return similarity_components(_texts(DataFolder(spark, data_dir).read("documents")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains 80% or more of the item."""
    data = DataFolder(spark, data_dir)
    return find_contamination(_texts(data.read("documents")), data.read("benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 inner-product matches of every 50th embedding, quantised to steps of 1/256."""
    embeddings = (
        DataFolder(spark, data_dir)
        .read("embeddings")
        .filter(is_finite_vector("embedding"))
    )
    quantised = transform("embedding", lambda value: floor(256 * value.cast("double")))
    vectors = embeddings.select("vec_id", quantised.alias("embedding"))
    return top_k_by_inner_product(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def language_model_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score every document with a Katz bigram model trained on 6/7 of the documents."""
    docs = _texts(DataFolder(spark, data_dir).read("documents"))
    is_held_out = held_out(7, 2)
    train_docs = Tokenized.of(docs.filter(~is_held_out))
    held_out_docs = Tokenized.of(docs.filter(is_held_out))
    model = load_or_fit_model(
        spark, model_path, KatzModel, partial(KatzModel.fit, train_docs)
    )
    return model.score(train_docs.union(held_out_docs)).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(lit(10), -col("score") / col("n_tokens")).alias("perplexity"),
    )


def page_texts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Extract the main text of every web page, using wrappers induced from its host's pages."""
    pages = spread(DataFolder(spark, data_dir).read("pages"))
    wrappers = load_or_build_table(spark, model_path, partial(induce_wrappers, pages))
    return extract_main_text(pages, wrappers).withColumn(
        "n_chars", length("text").cast("long")
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with two distinct, randomly sampled SentencePiece segmentations.

    Here ``model_path`` points to a local SentencePiece model, which is read but never written.
    """
    docs = _texts(DataFolder(spark, data_dir).read("documents"))
    return sample_segmentations(docs, Vocabulary.load(model_path))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in every document."""
    docs = _texts(DataFolder(spark, data_dir).read("documents"))
    return LicenseScanner().scan(docs).select("doc_id", "licenses", "notices")


def _texts(docs: DataFrame) -> DataFrame:
    return spread(docs.select("doc_id", "text"))
