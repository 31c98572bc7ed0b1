"""DuckDB reference queries for the process map jobs."""

from caseweave.plans.inputs_sql import (
    CROWDING_CTES,
    PATHWAY_LOG_CTES,
    STAY_LOG_CTES,
    elapsed_seconds_sql,
)


def _edges_cte(case_key: str) -> str:
    return f"""
edges AS (
    SELECT {case_key} AS case_key, IF(src IS NULL, 'start', 'step') AS kind, coalesce(src, '') AS src, dst, gap_s FROM trace
    UNION ALL SELECT {case_key}, 'end', dst, '', NULL FROM trace WHERE next_activity IS NULL
)"""


PROCESS_MAP = f"""
WITH {STAY_LOG_CTES}, {_edges_cte("stay_id")}
SELECT kind, src, dst, count(*) AS n, count(DISTINCT case_key) AS n_cases, avg(gap_s) AS mean_gap_s,
       quantile_cont(gap_s, 0.5) AS median_gap_s
FROM edges GROUP BY ALL"""

PROCESS_MAP_BY_ACUITY = f"""
WITH {STAY_LOG_CTES}, {_edges_cte("stay_id")}
SELECT acuity_case, kind, src, dst, count(*) AS n, count(DISTINCT case_key) AS n_cases, avg(gap_s) AS mean_gap_s,
       quantile_cont(gap_s, 0.5) AS median_gap_s
FROM edges JOIN triaged ON case_key = stay_id GROUP BY ALL"""

DAILY_USER_MAP = f"""
WITH trace AS (
    SELECT *, lag(event_type) OVER w AS src, event_type AS dst, lead(event_type) OVER w AS next_activity,
           {elapsed_seconds_sql("lag(ts) OVER w", "ts")} AS gap_s
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, ts::DATE ORDER BY ts, event_id, event_type)
), {_edges_cte("(user_id, ts::DATE)")}
SELECT kind, src, dst, count(*) AS n, count(DISTINCT case_key) AS n_cases, quantile_cont(gap_s, 0.5) AS median_gap_s
FROM edges GROUP BY ALL"""

TRANSITION_TIMES = f"""
WITH {STAY_LOG_CTES}
SELECT acuity_case, src, dst, count(*) AS n_gaps, min(gap_s) AS min_gap_s, max(gap_s) AS max_gap_s,
       avg(gap_s) AS mean_gap_s, quantile_cont(gap_s, 0.5) AS median_gap_s
FROM trace JOIN triaged USING (stay_id) WHERE gap_s IS NOT NULL GROUP BY ALL"""

SELF_LOOP_RATES = f"""
WITH {STAY_LOG_CTES}
SELECT acuity_case, activity, n_cases, count(DISTINCT stay_id) FILTER (src = dst) AS loop_cases,
       loop_cases / n_cases AS case_rate, count(*) AS n_events, count(*) FILTER (src = dst) AS n_loops,
       n_loops / count(*) AS event_rate
FROM trace JOIN (SELECT *, count(*) OVER (PARTITION BY acuity_case) AS n_cases FROM triaged) USING (stay_id)
GROUP BY 1, 2, 3"""

TRIAGE_TO_DISCHARGE_RATE = f"""
WITH {STAY_LOG_CTES}
SELECT acuity_case, count(DISTINCT stay_id) AS n_cases,
       count(DISTINCT stay_id) FILTER (src = 'Triage in the ED' AND dst = 'Discharge from the ED') AS path_cases,
       path_cases / n_cases AS rate
FROM trace JOIN triaged USING (stay_id) GROUP BY 1"""


def _cohort_comparison_sql(
    cohort_query: str, a: str, b: str, base_ctes: str = STAY_LOG_CTES
) -> str:
    def share_sql(cohort: str) -> str:
        cohort_size = f"(SELECT greatest(count(*), 1) FROM cohorts WHERE cohort = '{cohort.upper()}')"
        return f"count(DISTINCT stay_id) FILTER (cohort = '{cohort.upper()}') / {cohort_size}"

    def median_sql(cohort: str) -> str:
        return f"quantile_cont(gap_s, 0.5) FILTER (cohort = '{cohort.upper()}')"

    return f"""
WITH {base_ctes}, cohorts AS ({cohort_query})
SELECT src, dst, {share_sql(a)} AS share_{a}, {share_sql(b)} AS share_{b}, {share_sql(b)} - {share_sql(a)} AS share_diff,
       {median_sql(a)} AS median_{a}_s, {median_sql(b)} AS median_{b}_s, {median_sql(b)} - {median_sql(a)} AS median_diff_s
FROM trace JOIN cohorts USING (stay_id)
WHERE src IS NOT NULL AND cohort IN ('{a.upper()}', '{b.upper()}') GROUP BY src, dst"""


Q1_VS_Q4 = _cohort_comparison_sql(
    "SELECT stay_id, zone AS cohort FROM triaged", "q1", "q4"
)

HOME_VS_ADMITTED = _cohort_comparison_sql(
    "SELECT stay_id, disposition_case AS cohort FROM stays", "home", "admitted"
)

UNCROWDED_VS_CROWDED = _cohort_comparison_sql(
    "SELECT stay_id, IF(crowded_flag, 'CROWDED', 'CALM') AS cohort FROM crowding WHERE concurrency IS NOT NULL",
    "calm",
    "crowded",
    CROWDING_CTES,
)

BOTTLENECKS = f"""
WITH {STAY_LOG_CTES},
edges AS (
    SELECT zone, src, dst, count(*) AS n, sum(gap_s)::BIGINT AS total_s
    FROM trace JOIN triaged USING (stay_id) WHERE gap_s IS NOT NULL GROUP BY ALL
)
SELECT zone, row_number() OVER (PARTITION BY zone ORDER BY total_s DESC, src, dst) AS edge_rank, src, dst, n, total_s,
       total_s / nullif(sum(total_s) OVER (PARTITION BY zone), 0) AS time_share
FROM edges QUALIFY edge_rank <= 5"""

EVENTUALLY_FOLLOWS = f"""
WITH {STAY_LOG_CTES}
SELECT a.activity AS src, b.activity AS dst, count(*) AS n_pairs, count(DISTINCT a.stay_id) AS n_cases,
       avg({elapsed_seconds_sql("a.ts", "b.ts")}) AS mean_gap_s
FROM trace a JOIN trace b ON a.stay_id = b.stay_id AND a.pos < b.pos GROUP BY 1, 2"""

WEEKLY_DRIFT = f"""
WITH {STAY_LOG_CTES},
starts AS (SELECT stay_id, date_trunc('week', min(ts))::DATE AS week_start FROM log WHERE ts IS NOT NULL GROUP BY 1),
edges AS (
    SELECT week_start, src, dst, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY week_start) AS share
    FROM trace JOIN starts USING (stay_id) WHERE src IS NOT NULL GROUP BY 1, 2, 3
),
earlier AS (SELECT week_start + 7 AS week_start, src, dst, share AS share_before FROM edges),
changes AS (
    SELECT week_start, sum(abs(coalesce(share, 0) - coalesce(share_before, 0))) / 2 AS drift,
           count(*) FILTER (share_before IS NULL) AS n_new_edges
    FROM edges FULL JOIN earlier USING (week_start, src, dst)
    WHERE week_start IN (SELECT week_start FROM earlier) GROUP BY 1
)
SELECT week_start, n_cases, sum(n)::BIGINT AS n_steps, count(*) AS n_edges, drift, n_new_edges
FROM edges JOIN (SELECT week_start, count(*) AS n_cases FROM starts GROUP BY 1) USING (week_start)
LEFT JOIN changes USING (week_start) GROUP BY ALL"""

ANOMALY_SCORES = f"""
WITH {STAY_LOG_CTES}, {_edges_cte("stay_id")},
scored AS (
    SELECT case_key AS stay_id, (count(*) OVER (PARTITION BY kind, src, dst) + 1)
           / (count(*) OVER (PARTITION BY kind = 'start', src) + (SELECT count(DISTINCT activity) FROM log) + 1) AS p
    FROM edges
)
SELECT stay_id, count(*) AS n_steps, avg(-ln(p)) AS score, min(p) AS lowest_probability, min(p) < 0.01 AS is_unusual
FROM scored GROUP BY 1"""

TREATMENT_CYCLES = f"""
WITH {STAY_LOG_CTES},
run_starts AS (
    FROM trace WHERE ts IS NOT NULL AND activity IN ('Medicine dispensations', 'Vital sign check')
    QUALIFY activity = 'Medicine dispensations'
        AND lag(activity) OVER (PARTITION BY stay_id ORDER BY pos) IS DISTINCT FROM activity
),
cycles AS (SELECT stay_id, {elapsed_seconds_sql("ts", "lead(ts) OVER (PARTITION BY stay_id ORDER BY pos)")} AS s FROM run_starts)
SELECT acuity_case, count(DISTINCT stay_id) AS n_cases, count(DISTINCT stay_id) FILTER (s IS NOT NULL) AS cycle_cases,
       count(s) AS n_cycles, quantile_cont(s, 0.5) AS median_cycle_s
FROM triaged LEFT JOIN cycles USING (stay_id) GROUP BY 1"""

FIRST_WAITS = f"""
WITH {STAY_LOG_CTES},
arrived AS (SELECT *, count(*) OVER (PARTITION BY acuity_case) AS n_arrived FROM triaged WHERE arrival IS NOT NULL),
waits AS (
    SELECT acuity_case, n_arrived, stay_id, activity, min({elapsed_seconds_sql("arrival", "ts")}) / 60 AS minutes
    FROM log JOIN arrived USING (stay_id) WHERE ts >= arrival AND activity != 'Enter the ED' GROUP BY ALL
)
SELECT acuity_case, activity, count(*) AS n_cases, count(*) / max(n_arrived) AS case_share,
       quantile_cont(minutes, 0.5) AS median_wait_min, quantile_cont(minutes, 0.9) AS p90_wait_min
FROM waits GROUP BY 1, 2"""

# The sorted waiting times per edge, whose quantiles `approx_transition_quantiles` estimates.
SORTED_GAPS = f"""
WITH {STAY_LOG_CTES}
SELECT src, dst, list(gap_s ORDER BY gap_s) AS gaps FROM trace WHERE gap_s IS NOT NULL GROUP BY ALL"""

# The transitions and waiting times that define the linear system solved by `expected_time_to_end`.
STEPS_AFTER_EACH_ACTIVITY = f"""
WITH {PATHWAY_LOG_CTES}
SELECT pathway, activity, list(struct_pack(next_activity, gap_s := coalesce(next_gap_s, 0))) AS steps
FROM trace GROUP BY ALL"""
