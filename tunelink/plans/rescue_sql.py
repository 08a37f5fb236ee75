"""DuckDB SQL equivalents of the queries in ``plans.rescue``."""

from tunelink.plans import text_sql as text
from tunelink.plans.matching_sql import (
    LOOKUP_REPAIR,
    TITLE_KEYS,
    TRIMMED_RECORDS,
    TRIMMED_SONGS,
    TOP_MATCHES,
    build_top_matches_sql,
)

KNOWN_KEYS = f"""
SELECT DISTINCT lookup_key AS known_key FROM ({LOOKUP_REPAIR}) WHERE lookup_key IS NOT NULL"""

UNKNOWN_KEYS = f"""
SELECT my_lookup_key AS unknown_key, count(*) AS records
FROM ({TITLE_KEYS}) ANTI JOIN ({KNOWN_KEYS}) ON my_lookup_key = known_key
WHERE my_lookup_key IS NOT NULL GROUP BY ALL"""

FUZZY_KEY_RESCUE = f"""
SELECT unknown_key, known_key, records, count(*) OVER (PARTITION BY unknown_key) AS alternatives
FROM ({UNKNOWN_KEYS}) JOIN ({KNOWN_KEYS}) ON {text.one_edit_apart("unknown_key", "known_key")}
WHERE length(unknown_key) >= 5 AND length(known_key) >= 5"""

PREFIX_KEY_RESCUE = f"""
SELECT unknown_key, known_key, unknown_key[length(known_key) + 1:] AS remainder, records
FROM ({UNKNOWN_KEYS}) JOIN ({KNOWN_KEYS}) ON starts_with(unknown_key, known_key)
WHERE length(known_key) >= 5
QUALIFY length(known_key) = max(length(known_key)) OVER (PARTITION BY unknown_key)"""

WRITER_RESCUE = f"""
WITH asking AS (
    SELECT DISTINCT record_id, {text.upper("input_title")} AS asked,
           unnest(regexp_split_to_array(clean_writers, '[ ,]')) AS word
    FROM ({TOP_MATCHES}) WHERE song_code IS NULL),
offered AS (
    SELECT DISTINCT song_code, song_writers, {text.upper("song_title")} AS title,
           unnest({text.writer_chunks("song_writers")}) AS word
    FROM ({TRIMMED_SONGS})),
sharing AS MATERIALIZED (
    SELECT record_id, asked, song_code, song_writers, title, count(*)::INT AS shared_chunks
    FROM asking JOIN offered USING (word) GROUP BY ALL HAVING shared_chunks >= 2)
SELECT record_id, song_code, shared_chunks, distance
FROM (SELECT *, {text.edit_distance("asked", "title")} AS distance FROM sharing)
WHERE 2 * distance <= greatest(length(asked), length(title))
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY distance, shared_chunks DESC, song_code)
        = 1"""

_MEDLEY_PIECES = f"""
SELECT line_no, record_id, input_writers, generate_subscripts(pieces, 1)::INT AS piece_no,
       {text.trimmed("unnest(pieces)")} AS input_title
FROM (SELECT *, string_split(input_title, ' / ') AS pieces FROM ({TRIMMED_RECORDS}))
WHERE len(pieces) > 1"""

MEDLEY_MATCHES = f"""
SELECT line_no, piece_no, input_title AS piece_title, lookup_key, song_code, similarity, outcome
FROM ({build_top_matches_sql(_MEDLEY_PIECES, per="line_no, piece_no")})"""

PERFORMER_ASSISTED_MATCHES = f"""
WITH acts AS MATERIALIZED (
    SELECT *, {text.upper(text.repaired("input_performers"))} AS act FROM ({TOP_MATCHES})),
ballots AS (
    SELECT lookup_key, act, song_code AS suggested_code, count(*) AS votes
    FROM acts WHERE outcome = 'confirmed' AND act <> '' GROUP BY ALL)
SELECT record_id, song_code, suggested_code, votes,
       (sum(votes) OVER (PARTITION BY record_id))::BIGINT AS total_votes
FROM acts JOIN ballots USING (lookup_key, act) WHERE outcome = 'title_only'
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY votes DESC, suggested_code) = 1"""


def _build_confirmed_matches_sql(key_mapping_sql: str) -> str:
    rekeyed_sql = f"""
    SELECT record_id, line_no, input_title, input_writers, known_key
    FROM exact JOIN ({key_mapping_sql}) ON unknown_key = lookup_key WHERE song_code IS NULL"""
    return f"SELECT * FROM ({build_top_matches_sql(rekeyed_sql, key='known_key')}) WHERE outcome = 'confirmed'"


CASCADE_MATCHES = f"""
WITH exact AS MATERIALIZED ({TOP_MATCHES})
SELECT record_id,
       CASE WHEN exact.song_code IS NOT NULL THEN 'exact'
            WHEN prefix.song_code IS NOT NULL THEN 'prefix'
            WHEN fuzzy.song_code IS NOT NULL THEN 'fuzzy'
            WHEN writers.song_code IS NOT NULL THEN 'writers' ELSE 'none' END AS stage,
       coalesce(exact.song_code, prefix.song_code, fuzzy.song_code, writers.song_code) AS song_code
FROM exact
LEFT JOIN ({_build_confirmed_matches_sql(PREFIX_KEY_RESCUE)}) prefix USING (record_id)
LEFT JOIN ({_build_confirmed_matches_sql(FUZZY_KEY_RESCUE)}) fuzzy USING (record_id)
LEFT JOIN ({WRITER_RESCUE}) writers USING (record_id)"""
