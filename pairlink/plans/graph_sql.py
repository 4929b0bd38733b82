"""DuckDB reference queries for the graph jobs."""

_BOTH_PAPERS_EXIST = """
    source_id IN (SELECT paper_id FROM papers) AND target_id IN (SELECT paper_id FROM papers)"""

_GRAPH_CTE = f"""
edges AS MATERIALIZED (
    SELECT DISTINCT source_id, target_id FROM train_pairs
    WHERE label = 1 AND source_id <> target_id AND {_BOTH_PAPERS_EXIST}),
links AS MATERIALIZED (
    SELECT source_id AS paper_id, target_id AS neighbour FROM edges
    UNION SELECT target_id, source_id FROM edges)"""

_CANDIDATES_CTE = (
    f"candidates AS (SELECT DISTINCT * FROM candidate_pairs WHERE {_BOTH_PAPERS_EXIST})"
)

NEIGHBOUR_SCORES = f"""
WITH {_GRAPH_CTE}, {_CANDIDATES_CTE},
degrees AS (
    SELECT paper_id, count(neighbour) AS degree
    FROM papers LEFT JOIN links USING (paper_id) GROUP BY ALL),
around_source AS MATERIALIZED (
    SELECT source_id, target_id, neighbour FROM candidates JOIN links ON paper_id = source_id),
common AS (
    SELECT source_id, target_id, degree
    FROM around_source s
    JOIN links t ON t.paper_id = target_id AND t.neighbour = s.neighbour
    JOIN degrees d ON d.paper_id = s.neighbour)
SELECT source_id, target_id, s.degree AS source_degree, t.degree AS target_degree,
       count(c.degree) AS common_neighbours,
       common_neighbours / greatest(s.degree + t.degree - common_neighbours, 1) AS jaccard,
       coalesce(sum(1 / ln(c.degree)), 0) AS adamic_adar
FROM candidates
JOIN degrees s ON s.paper_id = source_id JOIN degrees t ON t.paper_id = target_id
LEFT JOIN common c USING (source_id, target_id)
WHERE source_id <> target_id GROUP BY source_id, target_id, s.degree, t.degree
"""

TWO_HOP_PAIRS = f"""
WITH {_GRAPH_CTE}
SELECT *
FROM (SELECT a.source_id, b.target_id, count(*) AS n_paths
      FROM edges a JOIN edges b ON a.target_id = b.source_id
      WHERE a.source_id <> b.target_id GROUP BY ALL)
ANTI JOIN train_pairs USING (source_id, target_id)
"""

HOP_DISTANCES = f"""
WITH RECURSIVE {_GRAPH_CTE}, {_CANDIDATES_CTE},
walks(source_id, target_id, hops) AS (
    SELECT source_id, source_id, 0 FROM candidates
    UNION
    SELECT w.source_id, e.target_id, hops + 1
    FROM walks w JOIN edges e ON e.source_id = w.target_id WHERE hops < 4)
SELECT source_id, target_id, min(hops) AS hops
FROM candidates LEFT JOIN walks USING (source_id, target_id) GROUP BY ALL
"""

PAGERANKS = f"""
WITH RECURSIVE {_GRAPH_CTE},
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY source_id) AS share FROM edges),
ranks(iteration, paper_id, pagerank) AS (
    SELECT 0, paper_id, 1 / count(*) OVER () FROM papers
    UNION ALL
    SELECT iteration + 1, paper_id,
           0.15 / count(*) OVER ()
           + 0.85 * (coalesce(inflow, 0) + sum(if(cites, 0, pagerank)) OVER () / count(*) OVER ())
    FROM ranks
    LEFT JOIN (SELECT DISTINCT source_id AS paper_id, true AS cites FROM edges) USING (paper_id)
    LEFT JOIN (SELECT target_id AS paper_id, sum(pagerank * share) AS inflow
               FROM ranks r JOIN shares ON r.paper_id = source_id GROUP BY target_id)
        USING (paper_id)
    WHERE iteration < 20)
SELECT paper_id, pagerank FROM ranks WHERE iteration = 20
"""

COMPONENTS = f"""
WITH RECURSIVE {_GRAPH_CTE},
lowest(paper_id, component_id) USING KEY (paper_id) AS (
    SELECT paper_id, paper_id FROM papers
    UNION ALL
    SELECT neighbour, min(changed.component_id)
    FROM lowest changed JOIN links USING (paper_id)
    JOIN recurring.lowest known ON known.paper_id = neighbour
    WHERE changed.component_id < known.component_id GROUP BY neighbour)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM lowest
"""
