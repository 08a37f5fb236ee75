"""Streaming jobs that keep their state in a stored table and return it when the stream ends.

Each micro-batch is aggregated by the skew-aware batch operators before it is merged. The merges are
commutative, so results do not depend on arrival order or batch boundaries.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    lit,
    sequence,
    unix_date,
)

from tunelink.operators.changes import get_latest_changes, latest_change_order
from tunelink.operators.cleaning import SONG_COLUMNS, get_known_keys, with_title_key
from tunelink.operators.index import SongIndex
from tunelink.operators.matching import (
    best_matches,
    is_confirmed,
    match_each_record,
    match_order,
)
from tunelink.scaling.scratch import materialize, materialize_with_metrics
from tunelink.sources.store import StoredTable
from tunelink.streaming.runner import run_stream

_SCORE_COLUMNS = ("similarity", "distance")
_MATCH_COLUMNS = (
    "record_id",
    "line_no",
    "lookup_key",
    *SONG_COLUMNS,
    *_SCORE_COLUMNS,
    "outcome",
)
_MAX_SKIPPED_GAPS = 16


def update_best_matches(
    records: DataFrame, index: SongIndex, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert the best match per record ID. A stored match is only replaced by a better one."""
    table = StoredTable(
        records.sparkSession, f"{output_dir}/matches", ["record_id"], match_order()
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.add(best_matches(batch_df, index).select(*_MATCH_COLUMNS), batch_name)

    run_stream(records, upsert_batch, output_dir, every)
    return table.read()


def sync_catalogue(
    changes: DataFrame, output_dir: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest change for each song.

    Deleted songs are kept as tombstones so that older, late-arriving changes cannot restore them.
    """
    path = f"{output_dir}/songs"
    table = StoredTable(
        changes.sparkSession, path, ["song_code"], latest_change_order()
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.add(get_latest_changes(batch_df), batch_name)

    run_stream(changes, upsert_batch, output_dir, every)
    return table.read()


def update_daily_match_rates(
    records: DataFrame, index: SongIndex, output_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain the daily match rate for each sender.

    Every row counts towards its report date, including duplicates and late arrivals.
    """
    table = StoredTable(records.sparkSession, f"{output_dir}/daily_rates")
    group_keys = ("report_day", "sender")
    metrics = ("records", "with_song", "confirmed")

    def merge_counts(batch_df: DataFrame, batch_name: str) -> None:
        counts_df = (
            match_each_record(_with_report_day(batch_df), index)
            .groupBy(*group_keys)
            .agg(count("*"), count("song_code"), count_if(is_confirmed()))
            .toDF(*group_keys, *metrics)
        )
        if table.exists():
            counts_df = counts_df.union(table.read().select(*group_keys, *metrics))
        df = counts_df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        table.replace(
            df.withColumn("match_rate", col("with_song") / col("records")), batch_name
        )

    run_stream(records, merge_counts, output_dir, every)
    return table.read()


def update_unknown_key_alerts(
    records: DataFrame,
    lookup: DataFrame,
    output_dir: str,
    every: str | None = None,
    window_days: int = 7,
    min_records: int = 3,
) -> DataFrame:
    """Maintain alerts for unknown keys reported at least ``min_records`` times in ``window_days``.

    State is stored as one count per unknown key and day, rather than per sliding window, and is
    range-partitioned by day. Each batch reads only the days that share a window with its own, and
    recomputes only the affected windows.
    """
    spark = records.sparkSession
    state_table = StoredTable(spark, f"{output_dir}/sightings")
    window_keys = ["window_start", "lookup_key"]
    daily_keys = ["report_day", "lookup_key"]
    alerts_table = StoredTable(spark, f"{output_dir}/alerts", key=window_keys)
    known_keys_df = materialize(get_known_keys(lookup))
    total = F.sum("records").alias("records")

    def explode_windows(counts_df: DataFrame) -> DataFrame:
        window_starts = sequence(date_sub("report_day", window_days - 1), "report_day")
        return counts_df.withColumn("window_start", explode(window_starts))

    def cluster_by_day(counts_df: DataFrame) -> DataFrame:
        return counts_df.repartitionByRange(*daily_keys).sortWithinPartitions(
            *daily_keys
        )

    def upsert_alerts(batch_df: DataFrame, batch_name: str) -> None:
        batch_counts_df, (batch_days,) = materialize_with_metrics(
            with_title_key(_with_report_day(batch_df), key="lookup_key")
            .filter(col("lookup_key") != "")
            .groupBy(*daily_keys)
            .agg(count("*").alias("records"))
            .join(known_keys_df, "lookup_key", "left_anti"),
            collect_set(unix_date("report_day")),
        )
        state_table.add(cluster_by_day(batch_counts_df), batch_name, compact=False)
        if state_table.is_due_for_compaction():
            state_table.replace(
                cluster_by_day(state_table.read().groupBy(*daily_keys).agg(total))
            )
        in_range_df = state_table.read().filter(
            _build_day_range_filter(batch_days, window_days - 1)
        )
        alerts_table.add(
            explode_windows(
                in_range_df.join(batch_counts_df, "lookup_key", "left_semi")
            )
            .groupBy(*window_keys)
            .agg(total)
            .filter(col("records") >= min_records)
            .join(explode_windows(batch_counts_df), window_keys, "left_semi"),
            batch_name,
        )

    run_stream(records, upsert_alerts, output_dir, every)
    return alerts_table.read()


def _build_day_range_filter(epoch_days: list[int], margin_days: int) -> Column:
    """Build a predicate that covers all days within ``margin_days`` of any of ``epoch_days``.

    The predicate can be pushed down to Parquet to skip files.
    """
    if not epoch_days:
        return lit(False)

    def to_date(epoch_day: int) -> Column:
        return date_from_unix_date(lit(epoch_day))

    day = col("report_day")
    days = sorted(epoch_days)
    predicate = day.between(
        to_date(days[0] - margin_days), to_date(days[-1] + margin_days)
    )
    gaps = [
        (start, end) for start, end in pairwise(days) if end - start > 2 * margin_days
    ]
    for start, end in sorted(gaps, key=lambda gap: gap[0] - gap[1])[:_MAX_SKIPPED_GAPS]:
        predicate &= (day <= to_date(start + margin_days)) | (
            day >= to_date(end - margin_days)
        )
    return predicate


def _with_report_day(records: DataFrame) -> DataFrame:
    timestamped_df = records.filter(col("reported_at").isNotNull())
    return timestamped_df.withColumn("report_day", col("reported_at").cast("date"))
