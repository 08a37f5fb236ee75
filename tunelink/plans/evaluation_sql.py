"""DuckDB SQL equivalents of the queries in ``plans.evaluation``."""

from tunelink.plans import text_sql as text
from tunelink.plans.matching_sql import (
    LOOKUP_REPAIR,
    MATCH_ORDER,
    SCORED,
    TITLE_KEYS,
    TRIMMED_ANSWERS,
    TRIMMED_RECORDS,
    TRIMMED_SONGS,
    TOP_MATCHES,
)
from tunelink.plans.review_sql import RANKED_SONGS

LABELS = f"""
SELECT record_id, min(known_code) AS known_code FROM ({TRIMMED_ANSWERS}) WHERE known_code <> ''
GROUP BY record_id HAVING count(DISTINCT known_code) = 1"""

IS_CORRECT = f"coalesce({text.short_code('song_code')} = known_code, false)"

LOOKUP_PAIRS = f"""
SELECT lookup_key, lookup_song_code AS song_code,
       max(if(regexp_full_match(usage_count, '[0-9]{{1,18}}'), usage_count, '0')::BIGINT)
       AS old_count
FROM ({LOOKUP_REPAIR}) WHERE lookup_key IS NOT NULL AND lookup_song_code IS NOT NULL GROUP BY ALL"""

_LABELLED_TOP_MATCHES = (
    f"SELECT * FROM ({TOP_MATCHES}) JOIN ({LABELS}) USING (record_id)"
)
_LABELLED_SCORED = f"SELECT * FROM ({SCORED}) JOIN ({LABELS}) USING (record_id)"

MATCH_ACCURACY = f"""
SELECT sender, count(*) AS labelled, count(song_code) AS found,
       count(*) FILTER ({IS_CORRECT}) AS correct,
       count(*) FILTER (list_contains(given_keys, lookup_key)) AS keys_agreed,
       correct / nullif(found, 0) AS precision_rate, correct / labelled AS recall_rate
FROM ({_LABELLED_TOP_MATCHES})
JOIN (SELECT record_id, list(lookup_key_given) AS given_keys FROM ({TRIMMED_ANSWERS}) GROUP BY ALL)
USING (record_id)
GROUP BY sender"""

MATCH_ERROR_CAUSES = f"""
WITH codes AS (SELECT song_code, {text.short_code("song_code")} AS short FROM ({TRIMMED_SONGS})),
rights AS (SELECT * FROM ({_LABELLED_SCORED}) WHERE {IS_CORRECT})
SELECT record_id, song_code, known_code, CASE
    WHEN lookup_key IS NULL THEN 'no_title'
    WHEN known_code NOT IN (SELECT short FROM codes) THEN 'not_in_catalogue'
    WHEN known_code NOT IN (SELECT short FROM codes JOIN ({LOOKUP_PAIRS}) USING (song_code))
        THEN 'not_in_lookup'
    WHEN record_id NOT IN (SELECT record_id FROM rights) THEN 'other_key'
    WHEN similarity > (SELECT max(r.similarity) FROM rights r WHERE r.record_id = w.record_id)
        THEN 'writers'
    WHEN distance < (SELECT min(r.distance) FROM rights r
                     WHERE r.record_id = w.record_id AND r.similarity = w.similarity)
        THEN 'distance'
    ELSE 'tie' END AS cause
FROM ({_LABELLED_TOP_MATCHES}) w WHERE NOT {IS_CORRECT}"""

SIMILARITY_THRESHOLD_CURVE = f"""
WITH labelled AS MATERIALIZED ({_LABELLED_TOP_MATCHES}),
found AS (SELECT * FROM labelled WHERE song_code IS NOT NULL)
SELECT threshold, count(*) AS accepted, count(*) FILTER ({IS_CORRECT}) AS correct,
       correct / accepted AS precision_rate,
       correct / (SELECT count(*) FROM labelled) AS recall_rate
FROM (SELECT DISTINCT similarity AS threshold FROM found) JOIN found ON similarity >= threshold
GROUP BY threshold"""

RIGHT_SONG_RANKS = f"""
SELECT song_rank, count(*) AS records,
       sum(count(*)) FILTER (song_rank > 0) OVER (ORDER BY song_rank) / sum(count(*)) OVER ()
       AS recall_at_rank
FROM (SELECT coalesce(min(song_rank) FILTER ({IS_CORRECT}), 0) AS song_rank
      FROM ({LABELS}) LEFT JOIN ({RANKED_SONGS}) USING (record_id)
      WHERE record_id IN (SELECT record_id FROM ({TRIMMED_RECORDS}))
      GROUP BY record_id)
GROUP BY song_rank"""

_CASELESS_DISTANCE = text.edit_distance(
    text.upper("input_title"), text.upper("song_title")
)

RANKING_POLICY_COMPARISON = f"""
WITH picks AS (
    SELECT known_code, first(song_code ORDER BY {MATCH_ORDER}) AS standard,
           first(song_code ORDER BY distance, {MATCH_ORDER}) AS title_first,
           first(song_code ORDER BY similarity DESC, coalesce({_CASELESS_DISTANCE}, 999),
                 {MATCH_ORDER}) AS caseless,
           first(song_code ORDER BY similarity DESC, coalesce(old_count, 0) DESC, {MATCH_ORDER})
           AS usage
    FROM ({_LABELLED_SCORED}) LEFT JOIN ({LOOKUP_PAIRS}) USING (lookup_key, song_code)
    GROUP BY record_id, known_code)
""" + " UNION ALL ".join(
    f"""
    SELECT '{policy}' AS policy, count(*) AS labelled,
           count(*) FILTER ({text.short_code(policy)} = known_code) AS correct,
           count(*) FILTER ({policy} IS DISTINCT FROM standard) AS changed
    FROM picks""" for policy in ("standard", "title_first", "caseless", "usage")
)

GIVEN_KEYS = f"""
SELECT DISTINCT {text.trimmed("input_title")} AS title, {text.trimmed("lookup_key")} AS given,
       {text.title_key("input_title")} AS computed
FROM known_answers WHERE input_title IS NOT NULL AND lookup_key IS NOT NULL"""

KEY_RULE_ABLATION = f"WITH given_keys AS MATERIALIZED ({GIVEN_KEYS})" + " UNION ALL ".join(
    f"""
    SELECT {step} AS step_no, count(*) AS pairs,
           count(*) FILTER (reduced <> computed) AS keys_changed,
           count(*) FILTER (reduced = given) AS agreed_without,
           count(*) FILTER (computed = given AND reduced <> given) AS helped,
           count(*) FILTER (computed <> given AND reduced = given) AS harmed
    FROM (SELECT *, {text.title_key("title", skipped_step=step)} AS reduced FROM given_keys)"""
    for step in (1, 2, 3, 4, 5, 6, 7, 9, 11)
)

KEY_LENGTH_TUNING = f"""
WITH keyed AS MATERIALIZED (
    SELECT * FROM ({TRIMMED_RECORDS}) JOIN ({TITLE_KEYS}) USING (line_no)
    LEFT JOIN ({LABELS}) USING (record_id) WHERE record_id IS NOT NULL)
""" + " UNION ALL ".join(
    f"""
    SELECT {length} AS key_length, count(DISTINCT line_no) AS records_hit,
           count(DISTINCT (line_no, song_code)) AS candidate_pairs,
           count(DISTINCT record_id) FILTER ({IS_CORRECT}) AS labels_reached
    FROM keyed JOIN ({LOOKUP_PAIRS})
    ON left(my_lookup_key, {length}) = left(lookup_key, {length})"""
    for length in (5, 10, 15, 20, 25)
)

LOOKUP_REPAIR_IMPACT = f"""
WITH keys AS MATERIALIZED ({TITLE_KEYS})
SELECT *, (SELECT count(*) FROM keys WHERE my_lookup_key = repaired_key) AS records_on_repaired,
       (SELECT count(*) FROM keys WHERE my_lookup_key = raw_key) AS records_on_raw
FROM (SELECT {text.trimmed("lookup_key")} AS raw_key,
             {text.repaired_digits("raw_key")} AS repaired_key, count(*) AS lookup_rows
      FROM lookup_keys GROUP BY ALL)
WHERE raw_key <> repaired_key"""

KEY_BLOCK_SIZES = f"""
SELECT lookup_key, count(DISTINCT line_no) AS records, count(DISTINCT input_title) AS titles,
       coalesce(max(listed), 0) AS lookup_rows, count(DISTINCT song_code) AS songs,
       count(*) AS candidate_rows, count(*) / sum(count(*)) OVER () AS work_share
FROM ({SCORED})
LEFT JOIN (SELECT lookup_key, count(*) AS listed FROM ({LOOKUP_REPAIR}) GROUP BY ALL)
USING (lookup_key)
WHERE lookup_key IS NOT NULL GROUP BY lookup_key"""
