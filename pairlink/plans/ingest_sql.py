"""DuckDB reference queries for the ingest jobs."""

from pairlink.plans.inputs_sql import LATEST_UPDATES_CTE, WHITESPACE_PATTERN

_CSV_FIELD = r'("(?:[^"\\]|\\.)*"|[^";][^;]*|)'
_SIX_CSV_FIELDS = "(?s)^" + ";".join([_CSV_FIELD] * 6) + "$"


def _parse_number_sql(expr: str, data_type: str = "BIGINT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def parsed_pair_lines_cte(file_kind: str, n_fields: int, separator: str = "','") -> str:
    """Build the ``parsed`` CTE: the status and parsed values of each ``file_kind`` pair line."""
    return f"""
parsed AS (
    SELECT line_id, sent_at, status,
           if(status = 'ok', source_id, NULL) AS source_id,
           if(status = 'ok', target_id, NULL) AS target_id,
           if(status = 'ok', try_cast(f[3] AS DOUBLE), NULL) AS label
    FROM (
        SELECT *, {_parse_number_sql("f[1]")} AS source_id, {_parse_number_sql("f[2]")} AS target_id,
               CASE WHEN len(f) IS DISTINCT FROM {n_fields} THEN 'bad_shape'
                    WHEN source_id IS NULL OR target_id IS NULL THEN 'bad_id'
                    WHEN f[3] NOT IN ('0', '1', '0.0', '1.0') THEN 'bad_label'
                    ELSE 'ok' END AS status
        FROM (SELECT *, [trim(x, ' ') FOR x IN string_split(raw_line, {separator})] AS f
              FROM pair_lines WHERE file_kind = '{file_kind}')))"""


PARSED_PAPER_LINES = rf"""
WITH split AS (
    SELECT line_id, regexp_matches(raw_line, '{_SIX_CSV_FIELDS}') AS well_formed,
           regexp_extract(raw_line, '{_SIX_CSV_FIELDS}', ['a', 'b', 'c', 'd', 'e', 'f']) AS g
    FROM paper_lines),
unquoted AS (
    SELECT line_id, well_formed,
           [nullif(if(x[1] = '"', regexp_replace(x[2:-2], '\\(["\\])', '\1', 'g'), x), '')
            FOR x IN [g.a, g.b, g.c, g.d, g.e, g.f]] AS f
    FROM split),
checked AS (
    SELECT *, {_parse_number_sql("f[1]")} AS paper_id, {_parse_number_sql("f[2]", "INT")} AS pub_year,
           CASE WHEN well_formed IS NOT TRUE THEN 'bad_shape'
                WHEN paper_id IS NULL THEN 'bad_id'
                WHEN pub_year IS NULL AND f[2] IS NOT NULL THEN 'bad_year'
                ELSE 'ok' END AS status
    FROM unquoted)
SELECT line_id, status, good.* EXCLUDE (line_id)
FROM checked LEFT JOIN (
    SELECT line_id, paper_id, pub_year, f[3] AS title, f[4] AS authors, f[5] AS journal,
           f[6] AS abstract
    FROM checked WHERE status = 'ok') good USING (line_id)
"""

PARSED_LABELLED_LINES = f"""
WITH {parsed_pair_lines_cte("labelled", 3)}
SELECT line_id, status, source_id, target_id, label FROM parsed
"""

PARSED_CANDIDATE_LINES = f"""
WITH {parsed_pair_lines_cte("candidate", 2)}
SELECT line_id, status, source_id, target_id FROM parsed
"""

NETWORK_EDGES = f"""
WITH {parsed_pair_lines_cte("network", 2, "chr(9)")}
SELECT source_id, target_id, count(*) AS n_lines FROM parsed WHERE status = 'ok' GROUP BY ALL
"""

PAPER_PROBLEMS = rf"""
SELECT paper_id, 'bad_year' AS problem FROM papers
WHERE pub_year IS NULL OR pub_year NOT BETWEEN 1993 AND 2003
UNION ALL
SELECT paper_id, 'no_title' FROM papers WHERE regexp_full_match(coalesce(title, ''), '{WHITESPACE_PATTERN}*')
UNION ALL
SELECT paper_id, 'no_abstract' FROM papers
WHERE regexp_full_match(coalesce(abstract, ''), '{WHITESPACE_PATTERN}*')
UNION ALL
SELECT paper_id, 'upper_case' FROM papers WHERE lower(abstract) <> abstract
UNION ALL
SELECT paper_id, 'punctuation' FROM papers
WHERE regexp_matches(replace(abstract, '-', ''), '\pP')
UNION ALL
SELECT DISTINCT paper_id, 'stop_word'
FROM (SELECT paper_id, unnest(regexp_split_to_array(lower(abstract), '{WHITESPACE_PATTERN}')) AS word
      FROM papers)
JOIN stop_words USING (word) WHERE word <> ''
"""

PAIR_STATUS_COUNTS = """
SELECT split,
       CASE WHEN source_id IS NULL OR target_id IS NULL THEN 'null_id'
            WHEN s.paper_id IS NULL THEN 'unknown_source'
            WHEN t.paper_id IS NULL THEN 'unknown_target'
            WHEN s.pub_year IS NULL OR t.pub_year IS NULL THEN 'no_year'
            WHEN split <> 'candidate' AND (label IN (0, 1)) IS NOT TRUE THEN 'bad_label'
            ELSE 'ok' END AS status,
       count(*) AS n_rows, count(*) FILTER (source_id = target_id) AS n_self_pairs
FROM (SELECT 'train' AS split, * FROM train_pairs
      UNION ALL SELECT 'test', * FROM test_pairs
      UNION ALL SELECT 'candidate', *, NULL FROM candidate_pairs)
LEFT JOIN papers s ON s.paper_id = source_id
LEFT JOIN papers t ON t.paper_id = target_id
GROUP BY ALL
"""

MERGED_PAPERS = f"""
WITH {LATEST_UPDATES_CTE}
SELECT *, CASE WHEN update_id IS NULL THEN 'kept'
               WHEN paper_id IN (SELECT paper_id FROM papers) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM updated_papers
"""

MERGED_LABELS = f"""
WITH {parsed_pair_lines_cte("labelled", 3)},
winners AS (
    SELECT source_id, target_id, label, line_id FROM parsed WHERE status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY source_id, target_id ORDER BY sent_at DESC NULLS LAST, line_id DESC) = 1)
SELECT * FROM winners
UNION ALL
SELECT *, NULL FROM train_pairs ANTI JOIN winners USING (source_id, target_id)
"""
