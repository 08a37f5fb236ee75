"""DuckDB SQL for the exact results of ``plans.learning`` and its model evaluation data."""

from tunelink.plans import text_sql as text
from tunelink.plans.evaluation_sql import GIVEN_KEYS, IS_CORRECT, LABELS
from tunelink.plans.matching_sql import (
    SCORED,
    TRIMMED_RECORDS,
    TRIMMED_SONGS,
    TOP_MATCHES,
)

HELD_OUT = f"""
SELECT record_id, known_code FROM ({LABELS}) JOIN ({TRIMMED_RECORDS}) USING (record_id)
GROUP BY ALL HAVING min(line_no) % 5 = 0"""

CORRECT_HELD_OUT_SONGS = f"""
SELECT DISTINCT record_id, song_code
FROM ({HELD_OUT}) JOIN ({TRIMMED_SONGS}) ON {text.short_code("song_code")} = known_code"""

CANDIDATE_SONGS = (
    f"SELECT DISTINCT record_id, song_code FROM ({SCORED}) WHERE song_code NOT NULL"
)

RULE_BASED_CODES = f"SELECT record_id, song_code FROM ({TOP_MATCHES})"

AGREEMENTS = f"""
SELECT similarity >= 10000, {text.upper("input_title")} = {text.upper("song_title")},
       len(string_split(input_writers, ',')) = len(string_split(song_writers, '/')),
       count(DISTINCT song_code) OVER (PARTITION BY line_no) = 1
FROM ({SCORED}) WHERE song_code IS NOT NULL"""

# Isotonic regression via the max-min formula: the fitted value at a score is the maximum over
# start <= score of the minimum over end >= score of the mean label in [start, end].
LEARNED_SCORE_CALIBRATION = f"""
WITH found AS MATERIALIZED (SELECT * FROM ({TOP_MATCHES}) WHERE song_code IS NOT NULL),
points AS (
    SELECT similarity AS score, count(*) AS examples, count(*) FILTER ({IS_CORRECT}) AS hits
    FROM found JOIN ({LABELS}) USING (record_id) GROUP BY ALL),
means AS (
    SELECT low.score AS start, high.score,
           sum(high.hits) OVER upwards / sum(high.examples) OVER upwards AS mean
    FROM points low JOIN points high ON high.score >= low.score
    WINDOW upwards AS (PARTITION BY low.score ORDER BY high.score)),
fit AS MATERIALIZED (
    SELECT score, max(least_mean) AS level
    FROM (SELECT score, min(mean) OVER (PARTITION BY start ORDER BY score DESC) AS least_mean
          FROM means)
    GROUP BY ALL)
SELECT record_id, song_code, similarity,
       coalesce((SELECT max(level) FROM fit WHERE score <= similarity),
                (SELECT min(level) FROM fit)) AS probability
FROM found"""

LEARNED_KEY_REWRITES = f"""
WITH heads AS (
    SELECT DISTINCT computed, given,
           list_max([n FOR n IN range(26) IF left(computed, n) = left(given, n)]) AS head
    FROM ({GIVEN_KEYS}) WHERE computed <> given AND '' NOT IN (computed, given)),
tails AS (
    SELECT *, list_max([n FOR n IN range(26) IF right(one, n) = right(other, n)]) AS tail
    FROM (SELECT head, computed[head + 1:] AS one, given[head + 1:] AS other FROM heads))
SELECT if(head = 0, if(tail = 0, 'whole', 'start'), if(tail = 0, 'end', 'inside')) AS place,
       left(one, length(one) - tail) AS computed_text,
       left(other, length(other) - tail) AS given_text, count(*) AS support
FROM tails GROUP BY ALL"""
