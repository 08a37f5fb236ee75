"""Small synthetic corpora for the tests."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import make_df

SYLLABLES = {
    "aa": "ka ri to mu sen na ki".split(),
    "bb": "lor wyn dha bel gho uzz ep".split(),
    "cc": "жа мир ско вел ду ны".split(),
}
SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
# Names that the operators use for their output and internal columns.
CLASHING_NAMES = (
    "id score label draw size text_key node component count _rank shingles item_id containment"
    " host template vector row chunk sample licenses spans document argument_0"
).split()


def words(seed, count, language="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed, count, language="aa"):
    return " ".join(words(seed, count, language))


def make_documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` pairs or plain texts, whose index is the id."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return make_df(spark, "doc_id long, text string", pairs)


def with_clashing_columns(table):
    extra_columns = (
        f"'extra' AS {name}" for name in CLASHING_NAMES if name not in table.columns
    )
    return table.selectExpr("*", *extra_columns)


def make_edge_case_documents(spark):
    """Create a DataFrame of edge-case documents.

    Includes null, empty, blank and very long texts, a duplicate row, a null id and extra columns.
    """
    rows = [
        (0, None),
        (1, ""),
        (2, " \n\t"),
        (3, prose(0, 150_000)),
        (4, "kari to"),
        (4, "kari to"),
    ]
    return with_clashing_columns(
        make_documents(spark, [*rows, (None, "sen \x00 😀 naki")])
    )


def write_corpus(output_dir, **rows_by_table):
    """Write the corpus tables as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(schema)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
