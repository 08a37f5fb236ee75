"""DuckDB SQL reference implementation of ``plans.deliveries``."""

from tunelink import layouts
from tunelink.plans.matching_sql import build_top_matches_sql

_QUOTED_FIELD_PATTERN = r'"(?:[^"\\]|\\.)*"'

PARSED_LINES = rf"""
SELECT *, line_id > min(line_id) OVER file AS is_data,
       [lower(name) FOR name IN arg_min(cells, line_id) OVER file] AS header
FROM (
    SELECT file_kind, file_name, line_id, [
        trim(nullif(if(regexp_full_match(cell, '(?s){_QUOTED_FIELD_PATTERN}'),
                       regexp_replace(cell[2:-2], '\\(["\\])', '\1', 'g'), cell), ''), ' ')
        FOR cell IN regexp_extract_all(line || chr(9), '(?s)({_QUOTED_FIELD_PATTERN}|[^\t]*)\t', 1)] AS cells
    FROM (
        SELECT *, if(line_id = min(line_id) OVER (PARTITION BY file_kind, file_name),
                     regexp_replace(line_text, '^\x{{FEFF}}', ''), line_text) AS line
        FROM delivery_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')))
WINDOW file AS (PARTITION BY file_kind, file_name)"""


def _build_load_sql(layout: layouts.Layout) -> str:
    def build_cell_sql(name: str) -> str:
        if name in layout.positions:
            return f"cells[{layout.positions[name] + 1}]"
        return f"cells[list_position(header, '{name}')]"

    select_list = ", ".join(
        f"{build_cell_sql(name)} AS {layout.renamed.get(name, name)}"
        for name in layout.columns
    )
    return f"""
    SELECT line_id, file_name, {select_list} FROM ({PARSED_LINES})
    WHERE file_kind = '{layout.kind}' AND is_data
      AND list_has_all(header, {layout.required_headers})"""


LOAD_RECORD_FILES = _build_load_sql(layouts.RECORDS)
LOAD_LOOKUP_FILES = _build_load_sql(layouts.LOOKUP)
LOAD_CATALOGUE_FILES = _build_load_sql(layouts.CATALOGUE)
LOAD_ANSWER_FILES = _build_load_sql(layouts.ANSWERS)

_REQUIRED = ", ".join(
    f"('{kind}', {layout.required_headers})" for kind, layout in layouts.LAYOUTS.items()
)

DELIVERY_VALIDATION = f"""
WITH files AS (
    SELECT file_kind, file_name, any_value(header) AS names,
           count(*) FILTER (cells IS NULL) AS blank_lines, count(*) FILTER (is_data) AS data_lines,
           count(*) FILTER (len(cells) < len(header)) AS short_lines,
           count(*) FILTER (len(cells) > len(header)) AS long_lines
    FROM delivery_lines LEFT JOIN ({PARSED_LINES}) USING (file_kind, file_name, line_id)
    GROUP BY ALL),
checked AS (
    SELECT *, len([name FOR name IN required IF list_contains(names, name) IS NOT TRUE])::INT
           AS missing_columns
    FROM files LEFT JOIN (VALUES {_REQUIRED}) kinds(file_kind, required) USING (file_kind))
SELECT file_kind, file_name, coalesce(missing_columns = 0, false) AS accepted, missing_columns,
       blank_lines, data_lines, short_lines, long_lines
FROM checked"""

NUMERIC_INFERENCE_DAMAGE = f"""
SELECT file_kind, file_name, column_no::INT AS column_no, count(*) AS cells,
       count(*) FILTER (cell <> try_cast(cell AS BIGINT)::VARCHAR) AS changed_cells,
       count(DISTINCT cell) AS distinct_texts,
       count(DISTINCT try_cast(cell AS BIGINT)) AS distinct_numbers
FROM (SELECT file_kind, file_name, len(header) AS width, unnest(cells) AS cell,
             generate_subscripts(cells, 1) AS column_no
      FROM ({PARSED_LINES}) WHERE is_data)
WHERE cell IS NOT NULL AND column_no <= width
GROUP BY 1, 2, 3
HAVING bool_and(regexp_full_match(cell, '[+-]?[0-9]{{1,18}}'))"""

_DELIVERED_RECORDS = f"""
SELECT file_name, line_id AS line_no, unique_input_record_identifier AS record_id, input_title,
       input_writers
FROM ({LOAD_RECORD_FILES})"""

MATCH_NEW_DELIVERIES = f"""
SELECT record_id, file_name, line_no AS line_id, lookup_key, song_code, outcome
FROM ({build_top_matches_sql(_DELIVERED_RECORDS, per="record_id, file_name")})
QUALIFY file_name = max(file_name) OVER (PARTITION BY record_id)"""
