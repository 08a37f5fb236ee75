"""DuckDB SQL for the exact values that ``plans.estimates`` approximates."""

from tunelink.plans.matching_sql import SCORED, TITLE_KEYS, TRIMMED_RECORDS

RECORDS_PER_KEY = f"""
SELECT my_lookup_key, count(*) FROM ({TITLE_KEYS}) WHERE my_lookup_key IS NOT NULL GROUP BY ALL"""

DISTINCT_COUNTS = f"""
SELECT if(grouping(sender), 'total', 'sender'), sender, count(*), count(DISTINCT my_lookup_key),
       count(DISTINCT record_id)
FROM ({TRIMMED_RECORDS}) JOIN ({TITLE_KEYS}) USING (line_no) GROUP BY ROLLUP (sender)"""

SCORES_BY_SENDER = f"""
SELECT sender, list(similarity ORDER BY similarity), list(distance ORDER BY distance)
FROM ({SCORED}) WHERE song_code IS NOT NULL GROUP BY sender"""
