"""DuckDB reference queries for the trace and variant jobs."""

from caseweave.plans.inputs_sql import STAY_LOG_CTES

_VARIANTS_CTES = f"""{STAY_LOG_CTES},
traces AS (
    SELECT stay_id, string_agg(activity, ',' ORDER BY pos) AS trace, count(*) AS n_events,
           first(activity ORDER BY pos) AS first_activity, last(activity ORDER BY pos) AS last_activity,
           min(ts) AS start_time, max(ts) AS end_time
    FROM trace GROUP BY 1
),
ranked AS (
    SELECT *, sum(n_cases) OVER () AS total, row_number() OVER w AS variant_rank, sum(n_cases) OVER w AS covered
    FROM (SELECT trace AS variant, count(*) AS n_cases FROM traces GROUP BY 1)
    WINDOW w AS (ORDER BY n_cases DESC, variant)
)"""

CASE_TRACES = f"WITH {_VARIANTS_CTES} SELECT * FROM traces"

RANKED_VARIANTS = f"""
WITH {_VARIANTS_CTES}
SELECT variant, n_cases, n_cases / total AS share, variant_rank, covered / total AS cumulative_share FROM ranked"""

EVENTS_OF_TOP_VARIANTS = f"""
WITH {_VARIANTS_CTES}
SELECT event_id, stay_id, activity, variant_rank
FROM log JOIN traces USING (stay_id) JOIN ranked ON variant = traces.trace
WHERE variant_rank <= (SELECT min(variant_rank) FROM ranked WHERE 2 * covered >= total)"""

NEAREST_PROTOTYPES = f"""
WITH {STAY_LOG_CTES},
words AS (
    SELECT stay_id, string_agg(letter, '' ORDER BY pos) AS word, string_agg(activity, ',' ORDER BY pos) AS variant
    FROM (SELECT *, chr((32 + dense_rank() OVER (ORDER BY activity))::INT) AS letter FROM trace) GROUP BY 1
),
prototypes AS (
    SELECT word AS prototype, row_number() OVER (ORDER BY count(*) DESC, variant, word) AS prototype_rank
    FROM words GROUP BY word, variant QUALIFY prototype_rank <= 20
)
SELECT stay_id, prototype_rank, levenshtein(word, prototype) AS distance FROM words, prototypes
QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY distance, prototype_rank) = 1"""

FILTERED_TRACE_VARIANTS = f"""
WITH {STAY_LOG_CTES},
marked AS (SELECT *, activity IN ('Enter the ED', 'Triage in the ED', 'Discharge from the ED') AS kept FROM trace)
SELECT skeleton, count(*) AS n_cases, sum(n)::BIGINT AS n_dropped, min(stay_id) AS example_stay_id
FROM (
    SELECT stay_id, coalesce(string_agg(activity, ',' ORDER BY pos) FILTER (kept), '') AS skeleton,
           count(*) FILTER (NOT kept) AS n
    FROM marked GROUP BY 1
)
GROUP BY 1"""
