"""Reports on best matches: outcomes, missing keys, and usage per song and per writer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_size,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exists,
    explode,
    explode_outer,
    greatest,
    grouping,
    lit,
    pmod,
    shiftright,
    transform,
    trunc,
    try_divide,
    when,
)

from tunelink.functions.columns import single_bit
from tunelink.functions.writers import (
    clean_writers,
    writer_chunks,
    writer_credits,
    writer_names,
)
from tunelink.operators.matching import OUTCOMES, has_song, is_confirmed
from tunelink.scaling.joins import lookup_join
from tunelink.scaling.ranking import with_running_totals
from tunelink.scaling.scratch import materialize
from tunelink.scaling.totals import (
    grand_total,
    get_mode_per_group,
    total,
    with_empty_groups,
)


def _report_month() -> Column:
    return trunc(col("reported_at").cast("date"), "month").alias("report_month")


def build_outcome_report(matches: DataFrame) -> DataFrame:
    """Count the outcomes per sender and month, per sender, and in total."""
    count_columns = ("records", *OUTCOMES)
    grain = (
        when(grouping("sender") == 1, "total")
        .when(grouping("report_month") == 1, "sender")
        .otherwise("sender_month")
    )
    rollup_counts = (
        matches.select("sender", _report_month(), "outcome")
        .rollup("sender", "report_month")
        .agg(
            grain.alias("grain"),
            count("*").alias("records"),
            *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES),
        )
    )
    return (
        with_empty_groups(rollup_counts, grain=["total"])
        .groupBy("grain", "sender", "report_month")
        .agg(*(total(name).alias(name) for name in count_columns))
        .withColumn(
            "match_rate", try_divide(col("confirmed") + col("title_only"), "records")
        )
    )


def rank_unknown_keys(matches: DataFrame) -> DataFrame:
    """Rank keys missing from the lookup by how many records each would resolve if added."""
    unmatched = matches.filter(col("outcome") == "unknown_key")
    unmatched = materialize(unmatched.select("lookup_key", "sender", "input_title"))
    sender_counts = unmatched.groupBy("lookup_key").agg(
        count_distinct("sender").alias("senders")
    )
    most_common_titles = get_mode_per_group(unmatched, ["lookup_key"], "input_title")
    key_stats = materialize(most_common_titles.join(sender_counts, "lookup_key"))
    ranked = with_running_totals(
        key_stats,
        order=[desc("rows"), "lookup_key"],
        amounts={"backlog_rank": lit(1), "resolved": col("rows")},
    )
    return ranked.select(
        "lookup_key",
        col("rows").alias("records"),
        "senders",
        col("input_title").alias("common_title"),
        "backlog_rank",
        (col("resolved") / grand_total(key_stats, "rows")).alias("cumulative_share"),
    )


def number_in_input_order(matches: DataFrame, records: DataFrame) -> DataFrame:
    """Return each match with its record's row number in the input and among the matches.

    Line numbers are packed into 64-bit bitmaps, so running totals need only one row per 64 lines.
    """
    match_lines = materialize(matches.select("record_id", "line_no", "song_code"))
    bucket = shiftright("line_no", 6).alias("stretch")
    line_bit = single_bit("line_no")
    sides = ("input", "output")
    bitmaps = materialize(
        records.select(bucket, line_bit.alias("input"), lit(0).alias("output"))
        .union(match_lines.select(bucket, lit(0), line_bit))
        .groupBy("stretch")
        .agg(*(bit_or(side).alias(side) for side in sides))
    )
    running_totals = with_running_totals(
        bitmaps, ["stretch"], {f"{side}_total": bit_count(side) for side in sides}
    )

    def compute_position(side: str) -> Column:
        remaining_bits = call_function(
            "shiftrightunsigned", col(side), pmod("line_no", 64)
        )
        return (col(f"{side}_total") - bit_count(remaining_bits) + 1).alias(
            f"{side}_position"
        )

    joined = match_lines.select("*", bucket).join(running_totals, "stretch")
    return joined.select(*match_lines.columns, *map(compute_position, sides))


def compute_song_usage(matches: DataFrame) -> DataFrame:
    """Count monthly usage per song and rank songs within each month; ties share a rank."""
    usage = materialize(
        matches.filter(has_song())
        .groupBy("song_code", _report_month())
        .agg(
            count("*").alias("records"),
            count_if(is_confirmed()).alias("confirmed"),
            count_distinct("sender").alias("senders"),
        )
    )
    # Rank distinct usage counts instead of songs: n uses yield at most sqrt(2n) distinct counts.
    song_count = count("*")
    month_window = Window.partitionBy("report_month").orderBy(desc("records"))
    cumulative_song_count = F.sum(song_count).over(month_window)
    ranks = usage.groupBy("report_month", "records").agg(
        (cumulative_song_count - song_count + 1).alias("month_rank")
    )
    return lookup_join(usage, ranks, "report_month", "records")


def compute_writer_shares(matches: DataFrame) -> DataFrame:
    """Split each song's usage equally among its writers; uncredited usage gets a null writer."""
    return (
        matches.filter(has_song())
        .groupBy("song_code", "song_writers")
        .agg(count("*").alias("uses"))
        .withColumn("credits", writer_credits("song_writers"))
        .withColumn("share", col("uses") / greatest(array_size("credits"), lit(1)))
        .select(
            "song_code", "uses", "share", explode_outer("credits").alias("writer_name")
        )
        .groupBy("writer_name")
        .agg(
            F.sum("uses").alias("records"),
            count_distinct("song_code").alias("songs"),
            F.sum("share").alias("usage_share"),
        )
    )


def find_credit_gaps(matches: DataFrame) -> DataFrame:
    """Find writers reported in confirmed records but missing from the song's catalogue credits."""
    confirmed = matches.filter(is_confirmed())
    record_counts = materialize(
        confirmed.groupBy(
            "song_code", "song_writers", "clean_writers", "sender"
        ).count()
    )
    credited = array_remove(transform(writer_chunks("song_writers"), clean_writers), "")
    uncredited = F.filter(
        writer_names("clean_writers"),
        lambda name: ~exists("credited", lambda chunk: name.contains(chunk)),
    )
    gaps = (
        record_counts.withColumn("credited", credited)
        .withColumn("writer_name", explode(uncredited))
        .groupBy("song_code", "writer_name")
        .agg(F.sum("count").alias("records"), count_distinct("sender").alias("senders"))
    )
    song_totals = record_counts.groupBy("song_code").agg(
        F.sum("count").alias("song_records")
    )
    return lookup_join(gaps, song_totals, "song_code")
