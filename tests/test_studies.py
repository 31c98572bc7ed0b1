"""Tests for the studies that discover and score multiple Petri nets. The small logs are synthetic."""

import json
import random
from collections import defaultdict
from statistics import mean

import pytest

from caseweave.mining.nets import PetriNet, Transition
from caseweave.operators.skew import SKEW_THRESHOLD_SETTING
from caseweave.plans import building_sql, conformance, discovery, studies
from caseweave.sources.tables import read_stage
from tests.brute_force import best_alignment_cost, is_run, replay_tokens
from tests.helpers import to_tuples, assert_same_rows, make_event_log, run_sql


def test_each_net_is_scored_on_its_own_pathway_traces(spark, small_dir, tmp_path):
    sql = "SELECT pathway, list(activity ORDER BY ts NULLS LAST, step_id) FROM care_steps GROUP BY pathway, case_id"
    traces_by_pathway = defaultdict(list)
    cases = conformance.conformance_per_pathway(spark, small_dir).collect()
    for pathway, trace in to_tuples(run_sql(small_dir, sql)):
        traces_by_pathway[pathway].append(trace)
    rows = studies.run_plain_log_study(spark, small_dir, str(tmp_path)).collect()
    assert (
        len(rows)
        == 3 * len(traces_by_pathway)
        == read_stage(spark, tmp_path, "places").where("initial = 1").count()
    )
    for row in rows:
        traces, pathway_cases = traces_by_pathway[row.pathway], [
            case for case in cases if case.pathway == row.pathway
        ]
        transitions = enumerate(json.loads(row.net))
        net = PetriNet(
            tuple(
                Transition(index, label, *map(tuple, arcs))
                for index, (label, *arcs) in transitions
            )
        )
        assert (row.num_traces, row.n_events) == (
            len(pathway_cases),
            sum(map(len, traces)),
        )
        assert row.replay_fitness == pytest.approx(
            mean(case[f"{row.miner}_replay"] for case in pathway_cases)
        )
        assert row.failed_traces == sum(
            case[f"{row.miner}_status"] != "aligned" for case in pathway_cases
        )
        if row.miner == "inductive":
            assert row.replay_fitness == row.alignment_fitness == 1
            assert all(is_run(json.loads(row.tree), trace) for trace in traces)
        elif not row.failed_traces:
            empty_trace_cost = best_alignment_cost(net, [])[0]
            fitness = mean(
                1 - best_alignment_cost(net, trace)[0] / (len(trace) + empty_trace_cost)
                for trace in traces
            )
            assert row.alignment_fitness == pytest.approx(fitness)
        if row.miner == "alpha":
            token_counts = [replay_tokens(net, trace) for trace in traces]
            assert row.replay_fitness == pytest.approx(
                mean(1 - (m / c + r / p) / 2 for p, c, m, r in token_counts)
            )


def test_study_accepts_three_column_csv_log(spark, tmp_path):
    traces = ["abc", "ac", "abc", "x"]
    lines = [
        f"{n},{step},2024-01-01 00:0{k}:00"
        for n, trace in enumerate(traces)
        for k, step in enumerate(trace)
    ]
    (tmp_path / "log.csv").write_text("\n".join(["ticket,step,at", *lines]))
    column_mapping = {
        "case": "ticket",
        "activity": "step",
        "time": "at",
        "tie_break": (),
        "workflow": None,
    }
    log_options = {
        "log_path": str(tmp_path / "log.csv"),
        "log_format": "csv",
        "cohort": "step = 'a'",
    }
    scores = {
        row.miner: row
        for row in studies.run_plain_log_study(
            spark, **log_options, **column_mapping
        ).collect()
    }
    assert json.loads(scores["inductive"].tree) == ["seq", "a", ["xor", None, "b"], "c"]
    assert [
        (scores[miner].n_events, scores[miner].precision)
        for miner in ("heuristics", "inductive")
    ] == [(8, 1)] * 2


def test_inductive_net_fits_thirteen_parallel_activities(spark, tmp_path):
    rng = random.Random(11)
    log = make_event_log(
        spark,
        {"p": [["start", *rng.sample("abcdefghijklm", 13), "end"] for _ in range(300)]},
    )
    log.events.write.parquet(str(tmp_path / "log"))
    log_options = {"case": "case_id", "time": "ts", "triaged_only": False}
    scores_df = discovery.run_mining_study(
        spark, log_path=str(tmp_path / "log"), **log_options
    )
    inductive_df = scores_df.where("miner = 'inductive'").select(
        "replay_fitness", "alignment_fitness", "missing", "failed_traces"
    )
    assert_same_rows(inductive_df, [(1.0, 1.0, 0, 0)])


def test_study_with_chunked_traces_resumes_after_skew_threshold_change(
    spark, tmp_path, monkeypatch, tight_limits
):
    def raise_error(*args):
        raise RuntimeError("simulated stop")

    make_event_log(spark, {"p": ["a" + "bc" * 20 + "d", "abcd"]}).events.write.parquet(
        str(tmp_path / "log")
    )
    paths = {"log_path": str(tmp_path / "log"), "output_dir": str(tmp_path / "study")}
    log_options = {"case": "case_id", "time": "ts", "triaged_only": False}
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(discovery, "edge_counts", raise_error)
        discovery.run_mining_study(spark, **paths, **log_options)
    spark.conf.unset(SKEW_THRESHOLD_SETTING)
    scores_df = discovery.run_mining_study(spark, **paths, **log_options)
    assert_same_rows(scores_df.select("num_traces", "n_events"), [(2, 46)] * 3)


def test_study_from_sources_matches_zone_counts(spark, small_dir, tmp_path):
    report_df = studies.run_study_from_sources(spark, small_dir, str(tmp_path))
    zones = to_tuples(run_sql(small_dir, building_sql.ZONE_COUNTS))
    assert_same_rows(
        report_df.select("zone", "n_cases", "inductive_fitness"),
        [(zone, n, 1.0) for zone, n, _ in zones],
    )
    n_events = sum(row.n_events for row in report_df.collect())
    assert [
        row.n_events
        for row in read_stage(spark, tmp_path / "mining", "scores").collect()
    ] == [n_events] * 3
    assert (
        read_stage(spark, tmp_path / "log", "statistics").first().n_events >= n_events
    )
