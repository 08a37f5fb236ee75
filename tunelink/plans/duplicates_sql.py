"""DuckDB SQL equivalents of the queries in ``plans.duplicates``."""

from tunelink.plans import text_sql as text
from tunelink.plans.evaluation_sql import LOOKUP_PAIRS
from tunelink.plans.matching_sql import (
    CATALOGUE_WRITER_CHUNKS,
    TRIMMED_SONGS,
    TOP_MATCHES,
)

DUPLICATE_SONG_PAIRS = f"""
WITH listed AS (
    SELECT lookup_key, song_code, list(chunk) AS chunks
    FROM ({LOOKUP_PAIRS}) JOIN ({CATALOGUE_WRITER_CHUNKS}) USING (song_code)
    WHERE lookup_key <> '' GROUP BY ALL)
SELECT code_a, code_b, count(*) AS shared_keys, shared_chunks, writer_overlap
FROM (SELECT a.song_code AS code_a, b.song_code AS code_b,
             len(list_intersect(a.chunks, b.chunks)) AS shared_chunks,
             shared_chunks / len(list_distinct(a.chunks || b.chunks)) AS writer_overlap
      FROM listed a JOIN listed b ON a.lookup_key = b.lookup_key AND a.song_code < b.song_code)
WHERE writer_overlap >= 0.5 GROUP BY ALL"""

DUPLICATE_SONG_CLUSTERS = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({DUPLICATE_SONG_PAIRS}),
links(one, other) AS (SELECT code_a, code_b FROM pairs UNION ALL SELECT code_b, code_a FROM pairs),
reach(song_code, reached) AS (
    SELECT song_code, song_code FROM ({TRIMMED_SONGS})
    UNION SELECT song_code, other FROM reach JOIN links ON reached = one)
SELECT song_code, min(reached) AS cluster_code, count(*) AS cluster_size FROM reach GROUP BY ALL"""

WRITER_SPELLING_VARIANTS = f"""
WITH credits AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS songs
    FROM (SELECT DISTINCT song_code, unnest({text.writer_credits("song_writers")}) AS name
          FROM ({TRIMMED_SONGS}))),
partners AS MATERIALIZED (
    SELECT DISTINCT own.name, own.songs, other.name AS cowriter
    FROM credits own JOIN credits other USING (song_code)
    WHERE own.name <> other.name AND length(own.name) >= 6)
SELECT a.name AS name_a, b.name AS name_b, a.songs AS songs_a, b.songs AS songs_b,
       count(*) AS shared_cowriters
FROM partners a JOIN partners b USING (cowriter)
WHERE a.name < b.name AND {text.one_edit_apart("a.name", "b.name")}
GROUP BY ALL"""

NEW_SONG_PROPOSALS = f"""
WITH RECURSIVE unknown AS MATERIALIZED (
    SELECT * FROM ({TOP_MATCHES}) WHERE outcome = 'unknown_key' AND lookup_key <> ''),
mentions AS (
    SELECT record_id, lookup_key AS key, unnest({text.writer_names("clean_writers")}) AS name
    FROM unknown),
links AS MATERIALIZED (
    SELECT DISTINCT a.record_id AS one, b.record_id AS other
    FROM mentions a JOIN mentions b USING (name)
    WHERE a.key = b.key
       OR least(length(a.key), length(b.key)) >= 5 AND {text.one_edit_apart("a.key", "b.key")}),
reach(record_id, reached) AS (
    SELECT record_id, record_id FROM unknown
    UNION SELECT record_id, other FROM reach JOIN links ON reached = one),
members AS (
    SELECT *, count(*) OVER (PARTITION BY proposal_id, input_title) AS title_records
    FROM unknown
    JOIN (SELECT record_id, min(reached) AS proposal_id FROM reach GROUP BY ALL) USING (record_id))
SELECT record_id, lookup_key, proposal_id,
       count(*) OVER (PARTITION BY proposal_id) AS proposal_size,
       first(input_title) OVER (PARTITION BY proposal_id ORDER BY title_records DESC, input_title)
       AS proposed_title
FROM members"""
