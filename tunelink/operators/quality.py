"""Data quality checks and input profiling for diagnosing why records fail to match."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    regexp_extract_all,
    struct,
    trim,
    when,
)

from tunelink.functions.codes import short_code
from tunelink.functions.text import is_ascii
from tunelink.layouts import IDENTIFIER, REPORTED_COLUMNS
from tunelink.operators.cleaning import (
    get_identified_records,
    repair_lookup,
    repair_record_text,
    get_song_rows,
    with_title_key,
)
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.scratch import materialize
from tunelink.scaling.totals import total, with_empty_groups


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first check each record fails, or null if it is valid."""
    reason = (
        when(col(IDENTIFIER).isNull(), "no_identifier")
        .when(trim(IDENTIFIER) == "", "blank_identifier")
        .when(col("input_title").isNull(), "no_title")
        .when(col("_key") == "", "empty_key")
    )
    return with_title_key(records, key="_key").withColumn("reason", reason).drop("_key")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank, padded, non-ASCII and distinct values in every string column."""
    string_columns = {
        name: [column for column, dtype in table.dtypes if dtype == "string"]
        for name, table in tables.items()
    }
    cells = reduce(
        DataFrame.union,
        (
            table.unpivot([], string_columns[name], "column_name", "cell").withColumn(
                "table_name", lit(name)
            )
            for name, table in tables.items()
        ),
    )
    cell, value = col("cell"), col("value")
    value_counts = cells.groupBy(
        "table_name", "column_name", trim(cell).alias("value")
    ).agg(
        count("*").alias("cells"),
        count_if(cell != trim(cell)).alias("padded"),
        F.max(length(cell)).alias("length"),
    )
    table_columns = [
        (name, column) for name, columns in string_columns.items() for column in columns
    ]
    table_names, column_names = zip(*table_columns)
    return (
        with_empty_groups(
            value_counts, table_name=table_names, column_name=column_names
        )
        .groupBy("table_name", "column_name")
        .agg(
            total("cells").alias("total_rows"),
            total(when(value.isNull(), col("cells"))).alias("null_cells"),
            total(when(value == "", col("cells"))).alias("blank_cells"),
            total(when(value != "", col("padded"))).alias("padded_cells"),
            total(when(~is_ascii(value), col("cells"))).alias("non_ascii_cells"),
            count(value).alias("distinct_values"),
            F.max("length").alias("max_length"),
        )
    )


def count_unrepaired_characters(records: DataFrame) -> DataFrame:
    """Count the non-ASCII code points that remain in titles and writers after text repair."""
    non_ascii_chars = regexp_extract_all("text", lit(r"[^\x00-\x7f]"), 0)
    return (
        repair_record_text(records)
        .unpivot("line_no", ["title", "writers"], "field", "text")
        .filter(~is_ascii("text"))
        .select("line_no", "field", explode(non_ascii_chars).alias("character"))
        .groupBy(F.ascii("character").alias("code_point"))
        .agg(
            count_if(col("field") == "title").alias("in_titles"),
            count_if(col("field") == "writers").alias("in_writers"),
            count_distinct("line_no").alias("records"),
            F.min("line_no").alias("first_line_no"),
        )
    )


def audit_duplicate_identifiers(records: DataFrame) -> DataFrame:
    """Find identifiers shared by multiple records and classify the duplicates.

    ``verdict`` is "resent" for exact duplicates, "variant" for different records with the same
    title key, and "conflict" if the keys differ, in which case matching probably drops another song.
    """
    identified = get_identified_records(records)
    duplicate_ids = identified.groupBy("record_id").count().filter(col("count") >= 2)
    versions = (
        lookup_join(identified, duplicate_ids, "record_id", how="left_semi")
        .groupBy("record_id", *REPORTED_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )
    verdict = (
        when(col("versions") == 1, "resent")
        .when(col("distinct_keys") >= 2, "conflict")
        .otherwise("variant")
    )
    return (
        with_title_key(versions, key="lookup_key")
        .groupBy("record_id")
        .agg(
            F.sum("copies").alias("record_rows"),
            count("*").alias("versions"),
            count_distinct("lookup_key").alias("distinct_keys"),
            F.min("first_line_no").alias("first_line_no"),
            F.max("last_line_no").alias("last_line_no"),
        )
        .withColumn("verdict", verdict)
    )


def audit_song_codes(lookup: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile song codes between the lookup and catalogue, and count short code collisions."""
    lookup_counts = (
        repair_lookup(lookup)
        .filter(col("lookup_song_code").isNotNull())
        .groupBy(col("lookup_song_code").alias("song_code"))
        .agg(count("lookup_key").alias("lookup_rows"))
    )
    catalogue_counts = (
        get_song_rows(catalogue)
        .groupBy("song_code")
        .agg(
            count("*").alias("catalogue_rows"),
            count_distinct(struct("song_title", "song_writers")).alias("versions"),
        )
    )
    codes = materialize(
        lookup_counts.join(catalogue_counts, "song_code", "full")
        .fillna(0)
        .withColumn("short_code", short_code("song_code"))
    )
    short_code_counts = codes.groupBy("short_code").agg(
        count("*").alias("codes_sharing_short")
    )
    status = (
        when(col("catalogue_rows") == 0, "orphan")
        .when(col("lookup_rows") == 0, "unreachable")
        .when(col("versions") >= 2, "conflicting")
        .otherwise("ok")
    )
    return lookup_join(codes, short_code_counts, "short_code").withColumn(
        "status", status
    )
