"""Every batch job whose result SQL can state is held against that statement."""

from functools import partial

import pytest

from caseweave.plans import (
    building,
    building_sql,
    cohorts,
    cohorts_sql,
    conformance,
    conformance_sql,
    crowding,
    crowding_sql,
    discovery,
    discovery_sql,
    log_tools,
    log_tools_sql,
    maps,
    maps_sql,
    patients,
    patients_sql,
    studies,
    variants,
    variants_sql,
)
from tests.helpers import assert_matches_sql, assert_same_rows

SQL_BY_JOB = {
    building.extract_case_ids: building_sql.CASE_IDS,
    building.build_activity_tables: building_sql.ACTIVITY_TABLE_SIZES,
    building.build_event_log: building_sql.RAW_LOG,
    building.build_clean_event_log: building_sql.CLEAN_LOG,
    building.profile_log_cleaning: building_sql.CLEANING_PROFILE,
    building.discharges_keep_unmatched: building_sql.ALL_DISCHARGES,
    building.source_quality_audit: building_sql.SOURCE_AUDIT,
    building.merge_stay_revisions: building_sql.REVISED_STAYS,
    building.refresh_log_after_revisions: building_sql.REFRESHED_LOG,
    building.zone_counts_from_sources: building_sql.ZONE_COUNTS,
    cohorts.case_table: cohorts_sql.CASE_TABLE,
    cohorts.acuity_distribution: cohorts_sql.ACUITY_DISTRIBUTION,
    cohorts.los_percentiles: cohorts_sql.LOS_PERCENTILES,
    cohorts.export_acuity_cohort: cohorts_sql.ACUITY_COHORT,
    cohorts.export_los_zones: cohorts_sql.ZONED_EVENTS,
    cohorts.export_crowding_log: cohorts_sql.CROWDED_EVENTS,
    cohorts.run_cohort_study: cohorts_sql.CASE_MIX,
    crowding.occupancy_timeline: crowding_sql.OCCUPANCY_TIMELINE,
    crowding.hourly_census: crowding_sql.HOURLY_CENSUS,
    crowding.crowding_episodes: crowding_sql.CROWDING_EPISODES,
    crowding.stay_crowding: crowding_sql.STAY_CROWDING,
    crowding.disposition_by_crowding: crowding_sql.DISPOSITION_BY_CROWDING,
    crowding.vital_gaps_by_crowding: crowding_sql.VITAL_GAPS_BY_CROWDING,
    maps.process_map: maps_sql.PROCESS_MAP,
    maps.process_map_by_acuity: maps_sql.PROCESS_MAP_BY_ACUITY,
    maps.generic_log_process_map: maps_sql.DAILY_USER_MAP,
    maps.transition_times_by_acuity: maps_sql.TRANSITION_TIMES,
    maps.self_loop_rates_by_acuity: maps_sql.SELF_LOOP_RATES,
    maps.triage_to_discharge_rate: maps_sql.TRIAGE_TO_DISCHARGE_RATE,
    maps.compare_zones_q1_q4: maps_sql.Q1_VS_Q4,
    maps.compare_home_admitted: maps_sql.HOME_VS_ADMITTED,
    maps.compare_calm_crowded: maps_sql.UNCROWDED_VS_CROWDED,
    maps.bottleneck_edges: maps_sql.BOTTLENECKS,
    maps.eventually_follows: maps_sql.EVENTUALLY_FOLLOWS,
    maps.weekly_process_drift: maps_sql.WEEKLY_DRIFT,
    maps.trace_anomaly_scores: maps_sql.ANOMALY_SCORES,
    maps.treatment_cycles: maps_sql.TREATMENT_CYCLES,
    maps.time_to_first_activity: maps_sql.FIRST_WAITS,
    variants.case_traces: variants_sql.CASE_TRACES,
    variants.trace_variants: variants_sql.RANKED_VARIANTS,
    variants.variant_coverage_filter: variants_sql.EVENTS_OF_TOP_VARIANTS,
    variants.nearest_frequent_variant: variants_sql.NEAREST_PROTOTYPES,
    variants.filter_activities: variants_sql.FILTERED_TRACE_VARIANTS,
    log_tools.drop_events_before_arrival: log_tools_sql.EVENTS_FROM_ARRIVAL,
    log_tools.log_csv_round_trip: log_tools_sql.RELOADED_LOG,
    log_tools.log_attributes_as_text: log_tools_sql.ATTRIBUTES_AS_TEXT,
    log_tools.order_log: log_tools_sql.EVENT_POSITIONS,
    log_tools.collapse_simultaneous_events: log_tools_sql.COLLAPSED_EVENTS,
    log_tools.profile_event_log: log_tools_sql.LOG_PROFILE,
    log_tools.activity_profile: log_tools_sql.ACTIVITY_PROFILE,
    patients.return_visits: patients_sql.RETURN_VISITS,
    patients.care_episodes: patients_sql.CARE_EPISODES,
    patients.vitals_around_dispensation: patients_sql.VITALS_AROUND_DISPENSATIONS,
    discovery.discover_alpha_net: discovery_sql.ALPHA_PLACES,
    discovery.discover_alpha_per_pathway: discovery_sql.ALPHA_PLACES_PER_PATHWAY,
    discovery.footprint_matrix: discovery_sql.FOOTPRINT,
    discovery.discover_heuristics_graph: discovery_sql.DEPENDENCY_GRAPH,
    discovery.heuristics_splits_and_joins: discovery_sql.SPLITS_AND_JOINS,
    conformance.alpha_replay_fitness: conformance_sql.ALPHA_REPLAY_TOTALS,
    conformance.token_replay_cases: conformance_sql.REPLAYED_CASES,
    conformance.deviation_hotspots: conformance_sql.PLACE_DEVIATIONS,
    conformance.replay_fitness_by_acuity: conformance_sql.REPLAY_BY_ACUITY,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", SQL_BY_JOB, ids=lambda job: job.__name__
)


def agrees_with_sql(spark, data_dir: str, job) -> None:
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])


@parametrize_jobs
def test_on_realistic_tables(spark, medium_dir, check_job, job):
    check_job(partial(agrees_with_sql, spark, medium_dir))


@parametrize_jobs
def test_on_messy_tables_with_heavy_keys(
    spark, messy_dir, tight_limits, check_job, job
):
    check_job(partial(agrees_with_sql, spark, messy_dir))


@parametrize_jobs
def test_on_empty_tables(spark, empty_dir, check_job, job):
    def check(job) -> None:
        if job is discovery.discover_alpha_net:
            assert_same_rows(
                job(spark, empty_dir), [("source", "", ""), ("sink", "", "")]
            )
        else:
            agrees_with_sql(spark, empty_dir, job)

    check_job(check)


# Jobs without a statement that no other test runs on empty tables, and the rows that they then return.
EMPTY_INPUT_ROW_COUNTS = {
    building.load_source_csv: 0,
    cohorts.stratified_case_sample: 0,
    conformance.token_replay_silent_nets: 0,
    conformance.align_cases: 0,
    conformance.compare_nets_by_alignment: 0,
    conformance.approx_alignment_fitness: 0,
    discovery.discover_heuristics_per_pathway: 0,
    discovery.discover_inductive_per_pathway: 0,
    discovery.discover_heuristics_net: 2,
    discovery.discover_inductive_model: 5,
    discovery.run_mining_study: 3,
    conformance.alignment_deviations: 0,
    conformance.conformance_per_pathway: 0,
    conformance.discover_care_rules: 0,
    conformance.net_precision: 0,
    conformance.net_waiting_times: 0,
    studies.run_plain_log_study: 0,
    studies.run_study_from_sources: 0,
    variants.frequent_trace_fragments: 0,
}


@pytest.mark.parametrize("job", EMPTY_INPUT_ROW_COUNTS, ids=lambda job: job.__name__)
def test_other_jobs_on_empty_tables(spark, empty_dir, check_job, job):
    def check(job) -> None:
        assert len(job(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS[job]

    check_job(check)
