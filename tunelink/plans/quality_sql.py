"""DuckDB SQL equivalents of the queries in ``plans.quality``."""

from tunelink import layouts
from tunelink.plans import text_sql as text
from tunelink.plans.matching_sql import (
    LOOKUP_REPAIR,
    TEXT_REPAIR,
    TITLE_KEYS,
    TRIMMED_ANSWERS,
    TRIMMED_RECORDS,
    TRIMMED_SONGS,
)

RECORD_VALIDATION = f"""
SELECT line_no, record_id, input_title,
       CASE WHEN record_id IS NULL THEN 'no_identifier'
            WHEN record_id = '' THEN 'blank_identifier'
            WHEN input_title IS NULL THEN 'no_title'
            WHEN my_lookup_key = '' THEN 'empty_key' END AS reason
FROM ({TRIMMED_RECORDS}) JOIN ({TITLE_KEYS}) USING (line_no)
WHERE reason IS NOT NULL"""

_TEXT_COLUMNS = {
    "input_records": (*layouts.RECORDS.columns, "sender"),
    "lookup_keys": layouts.LOOKUP.columns,
    "song_catalogue": layouts.CATALOGUE.columns,
    "known_answers": layouts.ANSWERS.columns,
}

COLUMN_QUALITY_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count(cell) AS null_cells, count(*) FILTER (bare = '') AS blank_cells,
           count(*) FILTER (bare NOT IN ('', cell)) AS padded_cells,
           count(*) FILTER (strlen(cell) > length(cell)) AS non_ascii_cells,
           count(DISTINCT bare) AS distinct_values, max(length(cell))::INT AS max_length
    FROM (SELECT {column} AS cell, {text.trimmed(column)} AS bare FROM {table})"""
    for table, columns in _TEXT_COLUMNS.items()
    for column in columns
)

UNREPAIRED_CHARACTERS = f"""
WITH repaired AS ({TEXT_REPAIR})
SELECT unicode(letter) AS code_point, count(*) FILTER (in_title) AS in_titles,
       count(*) FILTER (NOT in_title) AS in_writers, count(DISTINCT line_no) AS records,
       min(line_no) AS first_line_no
FROM (SELECT line_no, true AS in_title, unnest(string_split(title, '')) AS letter FROM repaired
      UNION ALL
      SELECT line_no, false, unnest(string_split(writers, '')) FROM repaired)
WHERE code_point > 127 GROUP BY code_point"""

REPEATED_IDENTIFIER_AUDIT = f"""
SELECT record_id, count(*) AS record_rows,
       count(DISTINCT (input_title, input_writers, input_performers)) AS versions,
       count(DISTINCT my_lookup_key) AS distinct_keys,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       CASE WHEN versions = 1 THEN 'resent' WHEN distinct_keys >= 2 THEN 'conflict'
            ELSE 'variant' END AS verdict
FROM ({TRIMMED_RECORDS}) JOIN ({TITLE_KEYS}) USING (line_no)
WHERE record_id IS NOT NULL GROUP BY record_id HAVING record_rows >= 2"""

SONG_CODE_AUDIT = f"""
WITH entries AS ({LOOKUP_REPAIR}), songs AS ({TRIMMED_SONGS}),
counted AS (
    SELECT code AS song_code,
           (SELECT count(lookup_key) FROM entries WHERE lookup_song_code = code) AS lookup_rows,
           (SELECT count(*) FROM songs WHERE songs.song_code = code) AS catalogue_rows,
           (SELECT count(DISTINCT (song_title, song_writers)) FROM songs
            WHERE songs.song_code = code) AS versions,
           {text.short_code("code")} AS short_code
    FROM (SELECT lookup_song_code AS code FROM entries UNION SELECT song_code FROM songs)
    WHERE code IS NOT NULL)
SELECT *, count(*) OVER (PARTITION BY short_code) AS codes_sharing_short,
       CASE WHEN catalogue_rows = 0 THEN 'orphan' WHEN lookup_rows = 0 THEN 'unreachable'
            WHEN versions >= 2 THEN 'conflicting' ELSE 'ok' END AS status
FROM counted"""

KNOWN_ANSWER_AUDIT = f"""
SELECT record_id, count(*) AS answer_rows, count(DISTINCT code) AS distinct_codes,
       count(DISTINCT nullif(lookup_key_given, '')) AS distinct_keys,
       (record_id IN (SELECT record_id FROM ({TRIMMED_RECORDS}))) IS TRUE AS has_record,
       count(DISTINCT code) FILTER (songs = 0) AS codes_not_in_catalogue,
       count(DISTINCT code) FILTER (songs >= 2) AS ambiguous_codes
FROM (SELECT *, nullif(known_code, '') AS code,
             (SELECT count(DISTINCT song_code) FROM ({TRIMMED_SONGS})
              WHERE {text.short_code("song_code")} = known_code) AS songs
      FROM ({TRIMMED_ANSWERS}))
GROUP BY record_id"""
