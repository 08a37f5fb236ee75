"""DuckDB SQL equivalents of the queries in ``plans.matching``, plus shared SQL fragments."""

from tunelink.plans import text_sql as text
from tunelink.plans.text_sql import trimmed

TRIMMED_RECORDS = f"""
SELECT line_no, {trimmed("unique_input_record_identifier")} AS record_id,
       {trimmed("input_title")} AS input_title, {trimmed("input_writers")} AS input_writers,
       {trimmed("input_performers")} AS input_performers, sender, reported_at
FROM input_records"""

TRIMMED_SONGS = f"""
SELECT {trimmed("database_song_code")} AS song_code, {trimmed("database_song_title")} AS song_title,
       {trimmed("database_song_writers")} AS song_writers
FROM song_catalogue WHERE database_song_code IS NOT NULL"""

TRIMMED_ANSWERS = f"""
SELECT {trimmed("unique_input_record_identifier")} AS record_id,
       {trimmed("lookup_key")} AS lookup_key_given, {trimmed("database_song_code")} AS known_code
FROM known_answers WHERE unique_input_record_identifier IS NOT NULL"""

TEXT_REPAIR = f"""
SELECT line_no, {text.repaired("input_title")} AS title,
       {text.repaired("input_writers")} AS writers,
       {text.repaired("input_performers")} AS performers
FROM ({TRIMMED_RECORDS})"""

TITLE_KEYS = f"SELECT line_no, {text.title_key('input_title')} AS my_lookup_key FROM input_records"

RECORD_WRITER_CLEANING = f"""
SELECT *, coalesce(len({text.writer_names("clean_writers")}), 0)::INT AS name_count
FROM (SELECT line_no, {text.clean_writers("input_writers")} AS clean_writers
      FROM ({TRIMMED_RECORDS}))"""

LOOKUP_REPAIR = f"""
SELECT {text.repaired_digits(trimmed("lookup_key"))} AS lookup_key,
       {trimmed("database_song_code")} AS lookup_song_code,
       {text.repaired_digits(trimmed("database_abb05v_writers"))} AS lookup_writers,
       {trimmed("usage_count")} AS usage_count
FROM lookup_keys"""

CATALOGUE_WRITER_CHUNKS = f"""
SELECT *, count(*) OVER (PARTITION BY chunk) AS songs_with_chunk
FROM (SELECT DISTINCT song_code, unnest({text.writer_chunks("song_writers")}) AS chunk
      FROM ({TRIMMED_SONGS}))"""

MATCH_ORDER = "similarity DESC, distance, song_code, line_no, song_title, song_writers"
_INPUT_TITLE_KEY = text.title_key("input_title")


def build_scores_sql(
    records: str = TRIMMED_RECORDS,
    songs: str = TRIMMED_SONGS,
    key: str = _INPUT_TITLE_KEY,
) -> str:
    """Build SQL that scores candidates for trimmed records, keeping all record columns."""
    return f"""
    WITH keyed AS MATERIALIZED (
        SELECT *, {key} AS lookup_key, {text.clean_writers("input_writers")} AS clean_writers
        FROM ({records}) WHERE record_id IS NOT NULL),
    candidates AS (
        SELECT DISTINCT keyed.*, song.*, entry.lookup_key IS NOT NULL AS key_known
        FROM keyed
        LEFT JOIN ({LOOKUP_REPAIR}) entry ON entry.lookup_key = keyed.lookup_key
        LEFT JOIN ({songs}) song ON song.song_code = entry.lookup_song_code)
    SELECT *,
           CASE WHEN input_writers IS NULL OR song_writers IS NULL THEN 0
                ELSE 99 + coalesce(list_sum([
                    if(contains(clean_writers, chunk), 10000 + 100 * length(chunk), -1)
                    FOR chunk IN {text.writer_chunks("song_writers")}]), 0)
           END::INT AS similarity,
           coalesce({text.edit_distance("input_title", "song_title")}, 999) AS distance
    FROM candidates"""


def build_top_matches_sql(
    records: str = TRIMMED_RECORDS,
    songs: str = TRIMMED_SONGS,
    key: str = _INPUT_TITLE_KEY,
    per: str = "record_id",
) -> str:
    """Build SQL for the best candidate and outcome in each ``per`` group of trimmed records."""
    return f"""
    SELECT *,
           CASE WHEN song_code IS NOT NULL THEN if(similarity >= 10000, 'confirmed', 'title_only')
                WHEN lookup_key IS NULL THEN 'no_title'
                WHEN key_known THEN 'missing_song'
                ELSE 'unknown_key' END AS outcome
    FROM ({build_scores_sql(records, songs, key)})
    QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY {MATCH_ORDER}) = 1"""


SCORED = build_scores_sql()
TOP_MATCHES = build_top_matches_sql()

CANDIDATE_SCORES = f"""
SELECT line_no, record_id, lookup_key, song_code, song_title, song_writers, similarity, distance
FROM ({SCORED})"""

MATCH_CANDIDATES = f"SELECT * EXCLUDE (similarity, distance) FROM ({CANDIDATE_SCORES})"

BEST_MATCHES = f"""
SELECT record_id, line_no, lookup_key, song_code, song_title, song_writers, similarity, distance,
       outcome
FROM ({TOP_MATCHES})"""

MATCHES_IN_INPUT_ORDER = f"""
SELECT record_id, line_no, song_code, input_position,
       row_number() OVER (ORDER BY line_no) AS output_position
FROM ({TOP_MATCHES})
JOIN (SELECT line_no, row_number() OVER (ORDER BY line_no) AS input_position FROM input_records)
USING (line_no)"""

MATCH_AND_COMPARE = f"""
SELECT record_id AS unique_input_record_identifier, input_title, lookup_key, lookup_key_given,
       song_code AS database_song_code, song_title AS database_song_title,
       song_writers AS database_song_writers
FROM ({TOP_MATCHES}) LEFT JOIN ({TRIMMED_ANSWERS}) USING (record_id)
ORDER BY line_no"""

MATCH_EVALUATION_FLAGS = f"""
SELECT record_id, lookup_key, lookup_key_given, {text.short_code("song_code")} AS short_code,
       known_code, if(lookup_key = lookup_key_given, '1', '') AS key_result,
       if(short_code = known_code, '1', '') AS code_result
FROM ({TOP_MATCHES}) LEFT JOIN ({TRIMMED_ANSWERS}) USING (record_id)"""
