"""Declarative ordering rules (Pesic and van der Aalst, 2006), for processes too unstructured for a Petri net."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    map_keys,
    posexplode,
    try_element_at,
)

from caseweave.operators.event_log import EventLog
from caseweave.operators.ordering import following, position, previous
from caseweave.operators.skew import lookup_join
from caseweave.sources.storage import materialize

MIN_SUPPORT = 0.05
MIN_CONFIDENCE = 0.9

# SQL predicate for each rule, evaluated on cases that contain activity a. `of_b` is null if the case has no b.
RULE_CONDITIONS = {
    "requires": "of_b IS NOT NULL",
    "excludes": "of_b IS NULL",
    "followed_by": "of_a.last < of_b.last",
    "preceded_by": "of_b.first < of_a.first",
    "directly_followed_by": "of_a.next = b",
    "directly_preceded_by": "of_a.previous = b",
}


def discover_rules(
    log: EventLog,
    by: Sequence[str],
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> tuple[DataFrame, DataFrame]:
    """Return each process's rules (`rule`, `a`, `b`) that meet both thresholds, and the cases that violate them.

    A rule applies to the cases that contain a. `support` is the fraction of all cases that it applies to, and
    `confidence` is the fraction of those in which it holds. Each case is first aggregated to one entry per activity,
    so the cost of evaluating the rules doesn't depend on trace length.
    """
    activity = col("activity")
    events = log.scan(
        _position=position(), next=following(activity), previous=previous(activity)
    )
    if_constant_sql = (
        "IF(count({0}) = count(*) AND min({0}) = max({0}), min({0}), NULL) AS {0}"
    )
    stats_sql = f"min(_position) AS first, max(_position) AS last, {if_constant_sql.format('next')}, {if_constant_sql.format('previous')}"
    activity_stats = events.groupBy(*log.case, "activity").agg(
        expr(f"struct({stats_sql}) AS facts")
    )
    cases = activity_stats.groupBy(*log.case).agg(
        expr("map_from_entries(collect_list(struct(activity, facts))) AS facts")
    )
    cases = materialize(cases)
    processes = cases.select(*by, posexplode(map_keys("facts"))).groupBy(*by)
    processes = materialize(
        processes.agg(
            collect_set("col").alias("alphabet"), expr("count_if(pos = 0) n_cases")
        )
    )
    rule_exprs = [
        f"({condition}) IS TRUE AS {rule}"
        for rule, condition in RULE_CONDITIONS.items()
    ]
    pairs = (
        lookup_join(cases, processes, by)
        .select("*", explode("facts").alias("a", "of_a"))
        .withColumn("b", explode("alphabet"))
        .where("a != b")
        .withColumn("of_b", try_element_at("facts", col("b")))
        .select(*log.case, "n_cases", "a", "b", *map(expr, rule_exprs))
    )
    counts = pairs.groupBy(*by, "n_cases", "a", "b").agg(
        count("*").alias("n_applies"),
        *[count_if(rule).alias(rule) for rule in RULE_CONDITIONS],
    )
    rules = materialize(
        counts.unpivot(
            [*by, "n_cases", "a", "b", "n_applies"],
            list(RULE_CONDITIONS),
            "rule",
            "n_holds",
        )
        .withColumns(
            {
                "support": expr("n_applies / n_cases"),
                "confidence": expr("n_holds / n_applies"),
            }
        )
        .where((col("support") >= min_support) & (col("confidence") >= min_confidence))
        .select(*by, "rule", "a", "b", "n_applies", "n_holds", "support", "confidence")
    )
    join_keys = [*by, "rule", "a", "b"]
    violations = (
        pairs.unpivot([*log.case, "a", "b"], list(RULE_CONDITIONS), "rule", "holds")
        .where("NOT holds")
        .drop("holds")
    )
    return rules, lookup_join(
        violations, rules.select(*join_keys), join_keys, "left_semi"
    )
