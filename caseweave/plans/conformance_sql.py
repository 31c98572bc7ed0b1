"""DuckDB SQL equivalents of the jobs that run token replay on plain nets."""

from caseweave.plans.discovery_sql import ALPHA_SEARCH_CTES, TRIAGED_TRACES_CTES
from caseweave.plans.inputs_sql import STAY_LOG_CTES

# One row per produced or consumed token. Expects the traces in `mined`, and `nets` defined by `transitions` and `arcs`.
_REPLAY_CTES = """
runs AS (
    SELECT nets.net, stay_id, max(pos) AS n, count(*) FILTER (label IS NULL) AS unknown_events
    FROM nets CROSS JOIN mined LEFT JOIN transitions t ON t.net = nets.net AND label = activity GROUP BY ALL
),
tokens AS (
    SELECT *, sum(change) OVER (PARTITION BY net, stay_id, place ORDER BY pos, change) AS balance FROM (
        SELECT net, stay_id, place, pos, change FROM mined JOIN arcs ON label = activity
        UNION ALL SELECT net, stay_id, 'source', 0, 1 FROM runs
        UNION ALL SELECT net, stay_id, 'sink', n + 1, -1 FROM runs
    )
),
ledgers AS (
    SELECT net, stay_id, place, count(*) FILTER (change = 1) AS produced, count(*) FILTER (change = -1) AS consumed,
           greatest(0, -min(balance)) AS missing, sum(change) + missing AS remaining
    FROM tokens GROUP BY 1, 2, 3
),
replayed AS (
    SELECT net, stay_id, sum(produced)::BIGINT AS produced, sum(consumed)::BIGINT AS consumed,
           sum(missing)::BIGINT AS missing, sum(remaining)::BIGINT AS remaining, unknown_events,
           1 - (sum(missing) / sum(consumed) + sum(remaining) / sum(produced)) / 2 AS fitness
    FROM ledgers JOIN runs USING (net, stay_id) GROUP BY ALL
)"""

CARE_REPLAY_CTES = f"""{STAY_LOG_CTES},
mined AS (FROM trace),
nets AS (SELECT net FROM care_nets GROUP BY 1 HAVING count(DISTINCT label) = count(*)),
transitions AS (FROM care_nets SEMI JOIN nets USING (net)),
arcs AS (
    SELECT net, label, unnest(list_distinct(inputs)) AS place, -1 AS change FROM transitions
    UNION ALL SELECT net, label, unnest(list_distinct(outputs)), 1 FROM transitions
), {_REPLAY_CTES}"""

_TOTAL_COLUMNS = "avg(fitness) AS log_fitness, " + ", ".join(
    f"coalesce(sum({name}), 0)::BIGINT AS total_{name}_tokens"
    for name in ("missing", "consumed", "remaining", "produced")
)

ALPHA_REPLAY_TOTALS = f"""
WITH RECURSIVE {TRIAGED_TRACES_CTES}, {ALPHA_SEARCH_CTES},
nets AS (SELECT 'alpha' AS net),
transitions AS (SELECT DISTINCT 'alpha' AS net, activity AS label FROM mined),
named AS (SELECT *, IF(kind = 'inner', [inputs, outputs]::VARCHAR, kind) AS place FROM places),
arcs AS (
    SELECT 'alpha' AS net, unnest(outputs) AS label, place, -1 AS change FROM named
    UNION ALL SELECT 'alpha', unnest(inputs), place, 1 FROM named
), {_REPLAY_CTES}
SELECT count(*) AS num_traces, {_TOTAL_COLUMNS} FROM replayed"""

REPLAYED_CASES = f"WITH {CARE_REPLAY_CTES} SELECT * FROM replayed"

PLACE_DEVIATIONS = f"""
WITH {CARE_REPLAY_CTES},
places AS (SELECT net, place FROM arcs UNION SELECT net, unnest(['source', 'sink']) FROM nets)
SELECT net, place, coalesce(sum(missing), 0)::BIGINT AS missing, coalesce(sum(remaining), 0)::BIGINT AS remaining,
       count(*) FILTER (ledgers.missing > 0) AS cases_missing,
       count(*) FILTER (ledgers.remaining > 0) AS cases_remaining
FROM places LEFT JOIN ledgers USING (net, place) GROUP BY 1, 2"""

REPLAY_BY_ACUITY = f"""
WITH {CARE_REPLAY_CTES}
SELECT net, acuity_case, count(*) AS num_traces, count(*) FILTER (missing + remaining = 0) AS fitting_traces, {_TOTAL_COLUMNS}
FROM replayed JOIN triaged USING (stay_id) GROUP BY 1, 2"""
