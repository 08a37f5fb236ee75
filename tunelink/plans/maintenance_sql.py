"""DuckDB SQL equivalents of the queries in ``plans.maintenance``."""

from tunelink.plans import text_sql as text
from tunelink.plans.evaluation_sql import LABELS, LOOKUP_PAIRS
from tunelink.plans.matching_sql import (
    TITLE_KEYS,
    TRIMMED_RECORDS,
    TRIMMED_SONGS,
    TOP_MATCHES,
    build_top_matches_sql,
)
from tunelink.plans.text_sql import trimmed

LOOKUP_USAGE_MERGE = f"""
SELECT lookup_key, song_code, old_count, count(record_id) AS added,
       old_count + added AS usage_count
FROM ({LOOKUP_PAIRS})
LEFT JOIN (SELECT * FROM ({TOP_MATCHES}) WHERE outcome = 'confirmed') USING (lookup_key, song_code)
GROUP BY lookup_key, song_code, old_count"""

LOOKUP_ALIAS_UPSERT = f"""
WITH proposals AS (
    SELECT record_id, my_lookup_key AS lookup_key, min(song_code) AS song_code
    FROM ({TRIMMED_RECORDS}) JOIN ({TITLE_KEYS}) USING (line_no) JOIN ({LABELS}) USING (record_id)
    JOIN ({TRIMMED_SONGS}) ON {text.short_code("song_code")} = known_code
    WHERE my_lookup_key <> '' GROUP BY ALL HAVING count(DISTINCT song_code) = 1)
SELECT lookup_key, song_code, if(old_count IS NULL, 'added', 'existing') AS origin,
       count(record_id) AS votes
FROM ({LOOKUP_PAIRS}) FULL JOIN proposals USING (lookup_key, song_code)
GROUP BY ALL"""

LOOKUP_BACKFILL = f"""
WITH pairs AS ({LOOKUP_PAIRS})
SELECT DISTINCT lookup_key, song_code,
       if(song_code IN (SELECT song_code FROM pairs), 'extra_key', 'unreachable') AS reason
FROM (SELECT {text.title_key("song_title")} AS lookup_key, song_code FROM ({TRIMMED_SONGS}))
ANTI JOIN pairs USING (lookup_key, song_code)
WHERE lookup_key <> ''"""

LATEST_CHANGES = f"""
SELECT {trimmed("database_song_code")} AS song_code, change_no, change_type,
       if(change_type = 'upsert', {trimmed("database_song_title")}, NULL) AS song_title,
       if(change_type = 'upsert', {trimmed("database_song_writers")}, NULL) AS song_writers,
       if(change_type = 'merge', {trimmed("merged_into_code")}, NULL) AS merged_into_code
FROM catalogue_changes
WHERE database_song_code IS NOT NULL AND change_type IN ('upsert', 'delete', 'merge')
QUALIFY row_number() OVER (PARTITION BY song_code ORDER BY changed_at DESC, change_no DESC) = 1"""

CATALOGUE_UPSERT = f"""
WITH latest AS ({LATEST_CHANGES}), exported AS ({TRIMMED_SONGS})
SELECT *, 'kept' AS status FROM exported ANTI JOIN latest USING (song_code)
UNION
SELECT song_code, song_title, song_writers,
       if(song_code IN (SELECT song_code FROM exported), 'updated', 'inserted')
FROM latest WHERE change_type = 'upsert'"""

REMATCH_AFTER_CHANGES = f"""
WITH earlier AS MATERIALIZED ({TOP_MATCHES}),
later AS MATERIALIZED ({build_top_matches_sql(songs=CATALOGUE_UPSERT)})
SELECT record_id, earlier.song_code AS old_code, later.song_code AS new_code,
       earlier.similarity AS old_similarity, later.similarity AS new_similarity,
       CASE WHEN old_code IS NULL THEN 'gained' WHEN new_code IS NULL THEN 'lost'
            ELSE 'moved' END AS effect
FROM earlier JOIN later USING (record_id)
WHERE old_code IS DISTINCT FROM new_code"""

MERGED_CODE_RESOLUTION = f"""
WITH RECURSIVE live AS MATERIALIZED ({CATALOGUE_UPSERT}),
retired AS MATERIALIZED (
    SELECT song_code, merged_into_code FROM ({LATEST_CHANGES}) WHERE merged_into_code IS NOT NULL),
ending(song_code, final_code, hops) AS (
    SELECT *, 1 FROM retired WHERE merged_into_code NOT IN (SELECT song_code FROM retired)
    UNION ALL
    SELECT retired.song_code, final_code, hops + 1
    FROM retired JOIN ending ON merged_into_code = ending.song_code)
SELECT song_code, final_code, hops,
       CASE WHEN final_code IS NULL THEN 'cycle'
            WHEN final_code IN (SELECT song_code FROM live) THEN 'live'
            ELSE 'dead_end' END AS status
FROM retired LEFT JOIN ending USING (song_code)"""

REDIRECTED_MATCHES = f"""
WITH winners AS MATERIALIZED ({TOP_MATCHES}), merged AS MATERIALIZED ({MERGED_CODE_RESOLUTION})
SELECT record_id, song_code, final_code, status FROM winners JOIN merged USING (song_code)"""
