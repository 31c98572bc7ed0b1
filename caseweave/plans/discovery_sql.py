"""DuckDB reference queries for the discovery jobs that have a unique correct result."""

from caseweave.plans.inputs_sql import PATHWAY_LOG_CTES, STAY_LOG_CTES

TRIAGED_TRACES_CTES = f"{STAY_LOG_CTES}, mined AS (SELECT *, '' AS pathway FROM trace SEMI JOIN triaged USING (stay_id))"

# Enumerate all sets of mutually unrelated activities, pair the causally related sets, and keep the maximal pairs.
ALPHA_SEARCH_CTES = """
seen AS (SELECT DISTINCT pathway, src, dst FROM mined WHERE src IS NOT NULL),
causal AS (FROM seen EXCEPT SELECT pathway, dst, src FROM seen),
steady AS (SELECT pathway, activity FROM mined EXCEPT SELECT pathway, src FROM seen WHERE src = dst),
sides(pathway, members) AS (
    SELECT pathway, [activity] FROM steady
    UNION ALL
    SELECT s.pathway, list_append(members, activity)
    FROM sides s JOIN steady n ON s.pathway = n.pathway AND activity > members[-1]
    WHERE NOT EXISTS (
        FROM seen WHERE seen.pathway = s.pathway AND list_has_all(list_append(members, activity), [src, dst])
    )
),
effects AS (
    SELECT pathway, members AS inputs, list(dst) AS caused FROM (
        SELECT pathway, members, dst FROM sides JOIN causal USING (pathway)
        WHERE list_contains(members, src) GROUP BY ALL HAVING count(*) = len(members)
    ) GROUP BY ALL
),
pairs AS (
    SELECT pathway, inputs, members AS outputs
    FROM effects JOIN sides USING (pathway) WHERE list_has_all(caused, members)
),
places AS (
    SELECT pathway, 'inner' AS kind, inputs, outputs FROM pairs p WHERE NOT EXISTS (
        FROM pairs o WHERE o.pathway = p.pathway AND len(o.inputs || o.outputs) > len(p.inputs || p.outputs)
            AND list_has_all(o.inputs, p.inputs) AND list_has_all(o.outputs, p.outputs)
    )
    UNION ALL SELECT pathway, 'source', [], list_sort(list(DISTINCT activity)) FROM mined WHERE src IS NULL GROUP BY 1
    UNION ALL SELECT pathway, 'sink', list_sort(list(DISTINCT activity)), [] FROM mined
    WHERE next_activity IS NULL GROUP BY 1
)"""

_PLACE_COLUMNS = """kind, coalesce(array_to_string(inputs, ','), '') AS inputs,
coalesce(array_to_string(outputs, ','), '') AS outputs"""

ALPHA_PLACES = f"WITH RECURSIVE {TRIAGED_TRACES_CTES}, {ALPHA_SEARCH_CTES} SELECT {_PLACE_COLUMNS} FROM places"

ALPHA_PLACES_PER_PATHWAY = f"""
WITH RECURSIVE {PATHWAY_LOG_CTES}, mined AS (FROM trace), {ALPHA_SEARCH_CTES} SELECT pathway, {_PLACE_COLUMNS} FROM places"""

FOOTPRINT = f"""
WITH {PATHWAY_LOG_CTES}, labels AS (SELECT DISTINCT pathway, activity FROM trace)
SELECT x.pathway, x.activity AS a, y.activity AS b, coalesce(ab.n, 0) AS n_ab, coalesce(ba.n, 0) AS n_ba,
       IF(n_ab > 0, IF(n_ba > 0, 'parallel', 'causes'), IF(n_ba > 0, 'caused_by', 'unrelated')) AS relation
FROM labels x JOIN labels y USING (pathway)
LEFT JOIN follows ab ON ab.pathway = x.pathway AND ab.src = x.activity AND ab.dst = y.activity
LEFT JOIN follows ba ON ba.pathway = x.pathway AND ba.src = y.activity AND ba.dst = x.activity"""

DEPENDENCY_GRAPH = f"""
WITH {TRIAGED_TRACES_CTES},
follows AS (
    SELECT src, dst, count(*) AS n, count(*) FILTER (next_activity = src) AS back
    FROM mined WHERE src IS NOT NULL GROUP BY ALL
),
counts AS (
    SELECT f.src, f.dst, f.n AS ab, coalesce(r.n, 0) AS ba, f.back + coalesce(r.back, 0) AS loops
    FROM follows f LEFT JOIN follows r ON f.src = r.dst AND f.dst = r.src
)
SELECT src, dst, ab AS n, IF(src = dst, ab / (ab + 1), (ab - ba) / (ab + ba + 1)) AS dependency,
       IF(src = dst, NULL, loops / (loops + 1)) AS loop_two
FROM counts WHERE dependency >= 0.5 OR loop_two >= 0.5"""

SPLITS_AND_JOINS = f"""
WITH {PATHWAY_LOG_CTES},
graph AS (
    SELECT f.* FROM follows f LEFT JOIN follows r ON f.pathway = r.pathway AND f.src = r.dst AND f.dst = r.src
    WHERE (f.n - coalesce(r.n, 0)) / (f.n + coalesce(r.n, 0) + 1) >= 0.5
),
branches AS (
    SELECT pathway, src AS a, 'split' AS side, dst AS other, n FROM graph
    UNION ALL SELECT pathway, dst, 'join', src, n FROM graph
),
measured AS (
    SELECT x.pathway, a, side, x.other AS b, y.other AS c, (
        SELECT coalesce(sum(n), 0) FROM follows f
        WHERE f.pathway = x.pathway AND least(src, dst) = x.other AND greatest(src, dst) = y.other
    ) / (x.n + y.n + 1) AS measure
    FROM branches x JOIN branches y USING (pathway, a, side) WHERE x.other < y.other
)
SELECT *, IF(measure >= 0.65, 'AND', 'XOR') AS kind FROM measured"""
