"""DuckDB SQL queries for the final results of the streaming jobs."""

from pairlink.plans.ingest_sql import parsed_pair_lines_cte
from pairlink.plans.inputs_sql import CANDIDATE_EXAMPLES_CTE, LATEST_UPDATES_CTE

CANDIDATE_SCORES = f"""
WITH {CANDIDATE_EXAMPLES_CTE}
SELECT source_id, target_id, score, prediction FROM examples
"""

CURRENT_CATALOGUE = f"WITH {LATEST_UPDATES_CTE} SELECT * FROM updated_papers"

DAILY_INTAKE = f"""
WITH {parsed_pair_lines_cte("labelled", 3)}
SELECT sent_at::DATE AS sent_day, count(*) FILTER (label = 1) AS n_links,
       count(*) FILTER (label = 0) AS n_non_links, count(*) FILTER (status <> 'ok') AS n_rejected
FROM parsed GROUP BY ALL
"""
