"""Load delivered files and incrementally match their records into a persistent table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from tunelink import layouts
from tunelink.operators.cleaning import get_keyed_records
from tunelink.operators.index import SongIndex
from tunelink.operators.matching import match_keyed_records
from tunelink.scaling.scratch import materialize
from tunelink.scaling.sizing import spread
from tunelink.sources.deliveries import (
    extract_file_headers,
    parse_files,
    get_rejected_files,
)
from tunelink.sources.store import StoredTable
from tunelink.sources.tables import overwrite_table

log = logging.getLogger(__name__)

_MATCH_COLUMNS = (
    "record_id",
    "file_name",
    "line_id",
    "lookup_key",
    "song_code",
    "outcome",
)


def load_files(lines: DataFrame, layout: layouts.Layout, output_dir: str) -> DataFrame:
    """Load all delivered files of one kind, overwriting any previous load, and return the rows.

    Rows are written to ``<output_dir>/rows``. Files missing a required column are skipped and listed
    in ``<output_dir>/rejected_files``.
    """
    headers = extract_file_headers(lines.filter(col("file_kind") == layout.kind))
    rejected_path = f"{output_dir}/rejected_files"
    if not overwrite_table(get_rejected_files(headers), rejected_path).isEmpty():
        log.warning(
            "Some %s files lack required columns; see %s", layout.kind, rejected_path
        )
    return overwrite_table(parse_files(lines, headers, layout), f"{output_dir}/rows")


def match_new_files(lines: DataFrame, index: SongIndex, output_dir: str) -> DataFrame:
    """Match unprocessed record files and return the full match table.

    For each identifier, the file whose name sorts last takes precedence across all runs. The tables
    under ``output_dir`` are ``matches``, ``rejected_files``, ``unidentified_lines`` and
    ``finished_files``. All are upserted by key and ``finished_files`` is written last, so the next
    run safely retries an interrupted one.
    """

    def open_table(name: str, key: list[str], order=()) -> StoredTable:
        return StoredTable(lines.sparkSession, f"{output_dir}/{name}", key, order)

    latest_file_first = [desc("file_name")]
    matches = open_table("matches", ["record_id"], latest_file_first)
    processed_files = open_table("finished_files", ["file_name"])

    lines = lines.filter(col("file_kind") == layouts.RECORDS.kind)
    if processed_files.exists():
        lines = lines.join(
            materialize(processed_files.read()), "file_name", "left_anti"
        )
    headers = extract_file_headers(lines)
    if processed_files.exists() and headers.isEmpty():
        return matches.read()

    parsed_rows = materialize(parse_files(lines, headers, layouts.RECORDS))
    records = get_keyed_records(
        spread(parsed_rows).withColumn("line_no", col("line_id"))
    )
    best_matches = match_keyed_records(
        records, index, ["record_id"], precedence=latest_file_first
    )
    matches.add(best_matches.select(*_MATCH_COLUMNS))
    open_table("rejected_files", ["file_name"]).add(get_rejected_files(headers))
    null_id_rows = parsed_rows.filter(col(layouts.IDENTIFIER).isNull())
    open_table("unidentified_lines", ["file_name", "line_id"]).add(null_id_rows)
    processed_files.add(headers.select("file_name", "accepted"))
    return matches.read()
