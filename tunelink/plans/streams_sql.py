"""DuckDB SQL for the final results of the streaming queries in ``plans.streams``."""

from tunelink.plans.evaluation_sql import IS_CORRECT
from tunelink.plans.maintenance_sql import LATEST_CHANGES
from tunelink.plans.matching_sql import (
    BEST_MATCHES,
    TITLE_KEYS,
    TRIMMED_ANSWERS,
    TRIMMED_RECORDS,
    build_top_matches_sql,
)
from tunelink.plans.rescue_sql import KNOWN_KEYS

_LINE_MATCHES = build_top_matches_sql(per="line_no")

STREAM_BEST_MATCHES = (
    f"SELECT * EXCLUDE (song_title, song_writers) FROM ({BEST_MATCHES})"
)

STREAM_RECORD_DEDUP = f"""
SELECT DISTINCT record_id, input_title, input_writers, input_performers
FROM ({TRIMMED_RECORDS}) WHERE record_id IS NOT NULL"""

STREAM_DAILY_MATCH_RATES = f"""
SELECT reported_at::DATE AS report_day, sender, count(*) AS records, count(song_code) AS with_song,
       count(*) FILTER (outcome = 'confirmed') AS confirmed, with_song / records AS match_rate
FROM ({_LINE_MATCHES}) WHERE reported_at IS NOT NULL GROUP BY report_day, sender"""

STREAM_UNKNOWN_KEY_ALERTS = f"""
SELECT window_start, lookup_key, count(*) AS records
FROM (SELECT reported_at::DATE - unnest(range(7))::INT AS window_start, my_lookup_key AS lookup_key
      FROM input_records JOIN ({TITLE_KEYS}) USING (line_no)
      ANTI JOIN ({KNOWN_KEYS}) ON my_lookup_key = known_key
      WHERE reported_at IS NOT NULL AND my_lookup_key <> '')
GROUP BY ALL HAVING records >= 3"""

STREAM_CATALOGUE_SYNC = LATEST_CHANGES

STREAM_ANSWER_CHECKS = f"""
SELECT DISTINCT line_no, record_id, song_code, lookup_key_given, known_code,
       coalesce(lookup_key = lookup_key_given, false) AS key_agrees, {IS_CORRECT} AS code_agrees
FROM ({_LINE_MATCHES}) JOIN ({TRIMMED_ANSWERS}) USING (record_id)"""
