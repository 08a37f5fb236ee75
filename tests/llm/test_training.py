"""Tests for the classifiers' size-limited training sample and held-out folds."""

import zlib

from tests.llm.corpora import make_documents
from tests.support import collect_rows, make_df
from tunelink.llm.training import SampleLimits, held_out, sample_labelled_docs


def collect_labelled_sample(spark, docs, labels, limits=SampleLimits()):
    labels_df = make_df(spark, "doc_id long, mark int", labels)
    return sorted(
        collect_rows(
            sample_labelled_docs(docs, labels_df, "mark", limits).select(
                "text", "label"
            )
        )
    )


def test_sample_deduplicates_and_drops_conflicting_labels(spark):
    docs = make_documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (None, "e"), (4, None)]
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (None, 1),
        (4, 0),
        (4, None),
        (9, 1),
    ]
    assert collect_labelled_sample(spark, docs, labels) == [(b"", 0), (b"a", 1)]


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = make_documents(spark, [f"{doc_id:010}" for doc_id in range(50)])
    labels = [(doc_id, 1) for doc_id in range(50)]
    row_limited = collect_labelled_sample(spark, docs, labels, SampleLimits(rows=7))
    assert len(row_limited) == 7
    assert (
        collect_labelled_sample(
            spark, docs.repartition(5), labels, SampleLimits(text_bytes=75)
        )
        == row_limited
    )


def test_folds_are_assigned_by_doc_id_checksum(spark):
    ids = [None, -3, *range(20)]
    flags = make_documents(spark, [(doc_id, "") for doc_id in ids]).select(
        held_out(4, 2)
    )
    expected = [
        doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in ids
    ]
    assert [flag for (flag,) in collect_rows(flags)] == expected
