"""DuckDB SQL equivalents of the cohort jobs."""

from caseweave.plans.inputs_sql import CROWDING_CTES, STAY_LOG_CTES


def _first_non_null_sql(column: str) -> str:
    return f"first({column} ORDER BY event_id) FILTER ({column} IS NOT NULL)"


CASE_TABLE = f"""
WITH {STAY_LOG_CTES}
SELECT stay_id, {_first_non_null_sql("subject_id")} AS subject_id, {_first_non_null_sql("hadm_id")} AS hadm_id,
       {_first_non_null_sql("gender")} AS gender, {_first_non_null_sql("arrival_transport")} AS arrival_transport,
       {_first_non_null_sql("acuity")} AS first_acuity, acuity_case, disposition_case, arrival, departure, los_min,
       date_diff('second', min(ts), max(ts)) AS duration_s, n_events
FROM log JOIN stays USING (stay_id) GROUP BY ALL"""

ACUITY_DISTRIBUTION = f"""
WITH {STAY_LOG_CTES},
mix AS (
    SELECT acuity_case, count(*) AS n_cases, sum(n_events)::BIGINT AS n_events
    FROM stays WHERE acuity_case IS NOT NULL GROUP BY ALL
)
SELECT *, n_cases / sum(n_cases) OVER () AS case_share, n_events / sum(n_events) OVER () AS event_share FROM mix"""

LOS_PERCENTILES = f"""
WITH {STAY_LOG_CTES}
SELECT cohort, count(*) AS n_cases, count(los_min) AS n_known, avg(los_min) AS mean_min,
       quantile_cont(los_min, 0.25) AS p25_min, quantile_cont(los_min, 0.5) AS p50_min,
       quantile_cont(los_min, 0.75) AS p75_min, quantile_cont(los_min, 0.95) AS p95_min,
       avg((los_min <= 500)::INT) AS share_within_500
FROM (SELECT unnest([acuity_case::VARCHAR, 'all']) AS cohort, los_min FROM triaged) GROUP BY ALL"""

ACUITY_COHORT = f"""
WITH {STAY_LOG_CTES},
cohort AS (SELECT stay_id, {_first_non_null_sql("acuity")} AS acuity_case FROM log GROUP BY ALL)
SELECT log.* EXCLUDE (ts) REPLACE (strftime(ts, '%Y-%m-%d %H:%M:%S') AS timestamps), acuity_case
FROM log JOIN cohort USING (stay_id) WHERE acuity_case = 3"""

ZONED_EVENTS = f"""
WITH {STAY_LOG_CTES}
SELECT event_id, stay_id, ts AS timestamps, activity, acuity_case, acuity_group, disposition_case, los_min,
       los_group, zone
FROM log JOIN triaged USING (stay_id)"""

CROWDED_EVENTS = f"""
WITH {CROWDING_CTES}
SELECT event_id, stay_id, concurrency, threshold, crowded_flag FROM log JOIN crowding USING (stay_id)"""

CASE_MIX = f"""
WITH {STAY_LOG_CTES}
SELECT attribute, value, count(*) AS n_cases, count(*) / sum(count(*)) OVER (PARTITION BY attribute) AS share
FROM (
    SELECT unnest(['los_group', 'zone', 'disposition_case']) AS attribute,
           unnest([los_group, zone, disposition_case]) AS value
    FROM triaged
)
WHERE value IS NOT NULL GROUP BY attribute, value"""
