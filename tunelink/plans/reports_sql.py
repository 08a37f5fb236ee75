"""DuckDB SQL equivalents of the queries in ``plans.reports``."""

from tunelink.operators.matching import OUTCOMES
from tunelink.plans import text_sql as text
from tunelink.plans.matching_sql import TOP_MATCHES

_MATCHES_WITH_MONTH = f"SELECT *, date_trunc('month', reported_at)::DATE AS report_month FROM ({TOP_MATCHES})"

MATCH_OUTCOME_REPORT = f"""
SELECT CASE grouping(sender, report_month) WHEN 0 THEN 'sender_month' WHEN 1 THEN 'sender'
            ELSE 'total' END AS grain,
       sender, report_month, count(*) AS records,
       {", ".join(f"count(*) FILTER (outcome = '{name}') AS {name}" for name in OUTCOMES)},
       count(song_code) / nullif(count(*), 0) AS match_rate
FROM ({_MATCHES_WITH_MONTH}) GROUP BY ROLLUP (sender, report_month)"""

UNKNOWN_KEY_BACKLOG = f"""
SELECT *, row_number() OVER backlog AS backlog_rank,
       sum(records) OVER backlog / sum(records) OVER () AS cumulative_share
FROM (SELECT lookup_key, count(*) AS records, count(DISTINCT sender) AS senders,
             first(input_title ORDER BY title_records DESC, input_title) AS common_title
      FROM (SELECT *, count(*) OVER (PARTITION BY input_title) AS title_records
            FROM ({TOP_MATCHES}) WHERE outcome = 'unknown_key')
      GROUP BY lookup_key)
WINDOW backlog AS (ORDER BY records DESC, lookup_key)"""

SONG_USAGE_TOTALS = f"""
SELECT song_code, report_month, count(*) AS records,
       count(*) FILTER (outcome = 'confirmed') AS confirmed, count(DISTINCT sender) AS senders,
       rank() OVER (PARTITION BY report_month ORDER BY count(*) DESC) AS month_rank
FROM ({_MATCHES_WITH_MONTH}) WHERE song_code IS NOT NULL GROUP BY song_code, report_month"""

WRITER_USAGE_SHARES = f"""
SELECT writer_name, count(*) AS records, count(DISTINCT song_code) AS songs,
       sum(share) AS usage_share
FROM (SELECT song_code, unnest(if(len(credits) > 0, credits, [NULL])) AS writer_name,
             1 / greatest(len(credits), 1) AS share
      FROM (SELECT song_code, {text.writer_credits("song_writers")} AS credits
            FROM ({TOP_MATCHES}) WHERE song_code IS NOT NULL))
GROUP BY writer_name"""

WRITER_CREDIT_GAPS = f"""
SELECT song_code, writer_name, count(*) AS records, count(DISTINCT sender) AS senders, song_records
FROM (SELECT song_code, sender, count(*) OVER (PARTITION BY song_code) AS song_records,
             [{text.clean_writers("chunk")} FOR chunk IN {text.writer_chunks("song_writers")}]
             AS credited,
             unnest({text.writer_names("clean_writers")}) AS writer_name
      FROM ({TOP_MATCHES}) WHERE outcome = 'confirmed')
WHERE [chunk FOR chunk IN credited IF chunk <> '' AND contains(writer_name, chunk)] = []
GROUP BY ALL"""
