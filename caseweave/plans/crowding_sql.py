"""DuckDB SQL equivalents of the occupancy and crowding jobs."""

from caseweave.plans.inputs_sql import (
    CROWDING_CTES,
    STAY_LOG_CTES,
    elapsed_seconds_sql,
    timeline_cte,
)

OCCUPANCY_TIMELINE = (
    f"WITH {STAY_LOG_CTES}, {timeline_cte('stays')} SELECT * FROM timeline"
)

_CENSUS_CTES = f"""{STAY_LOG_CTES},
present AS (FROM stays WHERE arrival < departure),
census AS (
    SELECT ts, count(stay_id) AS census, count(*) FILTER (arrival = ts) AS n_arrivals
    FROM (SELECT arrival AS ts FROM present UNION SELECT departure FROM present)
    LEFT JOIN present ON arrival <= ts AND ts < departure GROUP BY ALL
)"""

HOURLY_CENSUS = f"""
WITH {_CENSUS_CTES},
stay_hours AS (
    SELECT *, unnest(range(date_trunc('hour', arrival), departure, INTERVAL 1 HOUR)) AS hour_start FROM present
),
hours AS (
    SELECT hour_start, count(*) AS n_present, count(*) FILTER (arrival >= hour_start) AS n_arrivals,
           sum({elapsed_seconds_sql("greatest(arrival, hour_start)", "least(departure, hour_start + INTERVAL 1 HOUR)")}) / 3600
               AS mean_census,
           count(*) FILTER (arrival <= hour_start) AS opening
    FROM stay_hours GROUP BY ALL
)
SELECT hour_start, n_present, n_arrivals, mean_census, greatest(opening, later) AS peak_census
FROM hours LEFT JOIN (SELECT date_trunc('hour', ts) AS hour_start, max(census) AS later FROM census GROUP BY ALL)
USING (hour_start)"""

CROWDING_EPISODES = f"""
WITH {_CENSUS_CTES},
levels AS (
    SELECT *, (SELECT floor(quantile_cont(census, 0.75))::BIGINT FROM present JOIN census ON ts = arrival) AS threshold
    FROM census
),
ended AS (SELECT *, min(IF(census < threshold, ts, NULL)) OVER (ORDER BY ts DESC) AS end_time FROM levels)
SELECT min(ts) AS start_time, end_time, max(census) AS peak_census, sum(n_arrivals)::BIGINT AS n_arrivals, threshold
FROM ended WHERE census >= threshold GROUP BY ALL"""

DISPOSITION_BY_CROWDING = f"""
WITH {CROWDING_CTES}
SELECT crowded_flag, disposition_case, count(*) AS n_cases,
       count(*) / sum(count(*)) OVER (PARTITION BY crowded_flag) AS share
FROM crowding WHERE crowded_flag IS NOT NULL AND disposition_case IS NOT NULL GROUP BY 1, 2"""

VITAL_GAPS_BY_CROWDING = f"""
WITH {CROWDING_CTES}
SELECT crowded_flag, acuity_group, count(DISTINCT stay_id) AS n_cases, count(gap_s) AS n_gaps,
       quantile_cont(gap_s, 0.5) AS median_gap_s
FROM crowding LEFT JOIN (FROM trace WHERE src = 'Vital sign check' AND dst = src) USING (stay_id)
WHERE crowded_flag IS NOT NULL GROUP BY ALL"""

STAY_CROWDING = f"""
WITH {CROWDING_CTES}
SELECT stay_id, arrival, departure, zone, concurrency, threshold, crowded_flag
FROM crowding WHERE concurrency IS NOT NULL"""
