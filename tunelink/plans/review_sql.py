"""DuckDB SQL equivalents of the queries in ``plans.review``."""

from tunelink.plans.matching_sql import (
    MATCH_ORDER,
    SCORED,
    TRIMMED_ANSWERS,
    TOP_MATCHES,
)

TIED_BEST_CANDIDATES = f"""
SELECT *, count(*) OVER (PARTITION BY record_id) AS tied_songs
FROM (SELECT DISTINCT record_id, song_code, similarity, distance FROM ({SCORED})
      QUALIFY rank() OVER (PARTITION BY record_id ORDER BY similarity DESC, distance) = 1)
WHERE song_code IS NOT NULL
QUALIFY tied_songs >= 2"""

MATCH_TRIAGE = f"""
SELECT *, CASE WHEN song_code IS NULL THEN 'unmatched'
               WHEN similarity >= 10000 AND coalesce(margin, 1) > 0 THEN 'accept'
               ELSE 'review' END AS decision
FROM (SELECT winner.record_id, winner.song_code, winner.similarity,
             min(winner.similarity - rival.similarity) AS margin
      FROM ({TOP_MATCHES}) winner
      LEFT JOIN ({SCORED}) rival
      ON rival.record_id = winner.record_id AND rival.song_code <> winner.song_code
      GROUP BY ALL)"""

RANKED_SONGS = f"""
SELECT record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY {MATCH_ORDER})::INT AS song_rank,
       song_code, song_title, song_writers, similarity, distance
FROM (SELECT * FROM ({SCORED}) WHERE song_code IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY record_id, song_code ORDER BY {MATCH_ORDER}) = 1)"""

REVIEW_SHORTLISTS = f"SELECT * FROM ({RANKED_SONGS}) WHERE song_rank <= 3"

REVIEW_SAMPLE = f"""
SELECT record_id, sender, outcome, song_code,
       count(*) OVER (PARTITION BY sender, outcome) AS stratum_size,
       stratum_size / least(stratum_size, 10) AS weight
FROM ({TOP_MATCHES}) ANTI JOIN ({TRIMMED_ANSWERS}) USING (record_id)
QUALIFY row_number() OVER (PARTITION BY sender, outcome ORDER BY sha256(record_id)) <= 10"""
