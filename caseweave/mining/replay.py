"""Token replay on plain nets (Rozinat and van der Aalst, 2008), in built-in functions only.

An event fires the transition of its label whether or not that is enabled. The balance of a place is therefore
a signed sum of how often each label has occurred so far, and the tokens that the place was missing are the
depth to which its balance fell. One ordered pass counts the labels for all nets together.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, avg, col, count, expr, get, lit

from caseweave.functions.numbers import total
from caseweave.mining.nets import SINK, SOURCE, PetriNet
from caseweave.operators.event_log import EventLog
from caseweave.operators.ordering import position, running_sum

TOKEN_COUNT_COLUMNS = ("produced", "consumed", "missing", "remaining")


def filter_plain_nets(nets: dict[str, PetriNet]) -> dict[str, PetriNet]:
    """The nets without silent transitions and repeated labels."""
    return {name: net for name, net in nets.items() if net.is_plain}


def replay_fitness() -> Column:
    """1 for a trace that lacks no token and leaves none, down to 0."""
    return expr("1 - (missing / consumed + remaining / produced) / 2")


class _BalanceSqlBuilder:
    """Writes the SQL for place balances over the columns `_label` and `_seen_<label number>`.

    Only numbers go into the SQL text. Names of nets, places and labels are passed as literals.
    """

    def __init__(self, nets: dict[str, PetriNet]):
        if len(filter_plain_nets(nets)) < len(nets):
            raise ValueError(
                "Nets with silent transitions or repeated labels need guided_replay"
            )
        self.nets = nets
        self.labels = sorted({label for net in nets.values() for label in net.labels})
        self.number = {
            label: number for number, label in enumerate(self.labels, start=1)
        }
        self.counters = [f"_seen_{number}" for number in self.number.values()]

    def count_labels(self, log: EventLog) -> DataFrame:
        """The events with their label's number, 0 if no net has it, their `position` and the running counts."""
        label = array_position(lit(self.labels).cast("array<string>"), col("activity"))
        seen = {
            f"_seen_{number}": running_sum(expr(f"int(_label = {number})"))
            for number in self.number.values()
        }
        return log.with_events(log.events.withColumn("_label", label)).scan(
            position=position(), **seen
        )

    def balance(self, net: PetriNet, place: str) -> str:
        """The tokens on a place after the counted events."""
        terms = [
            f"+ _seen_{self.number[step.label]}"
            for step in net.transitions
            if place in step.outputs
        ]
        terms += [
            f"- _seen_{self.number[step.label]}"
            for step in net.transitions
            if place in step.inputs
        ]
        return " ".join([f"{int(place == SOURCE)}L", *sorted(terms)])

    def low_point(self, net: PetriNet, place: str) -> str:
        """The balance after the current event has taken its tokens and before it has put any."""
        filling = sorted(
            self.number[step.label] for step in net.transitions if place in step.outputs
        )
        return " - ".join(
            [
                self.balance(net, place),
                *[f"int(_label = {number})" for number in filling],
            ]
        )

    def weighted_count(self, weights: dict[str, int]) -> str:
        """The sum of the counted events' weights."""
        return " + ".join(
            [
                "0L",
                *[
                    f"{weight} * _seen_{self.number[label]}"
                    for label, weight in weights.items()
                ],
            ]
        )

    def per_case(self, log: EventLog) -> tuple[DataFrame, dict[tuple[str, str], str]]:
        """One row per case with its final counts, and the SQL for the tokens that each net's places were missing."""
        low_points = {
            (name, place): self.low_point(net, place)
            for name, net in self.nets.items()
            for place in net.places
        }
        # Places that are wired alike share one aggregate.
        lowest = {
            sql: f"_lowest_{index}"
            for index, sql in enumerate(dict.fromkeys(low_points.values()))
        }
        aggregates = [f"max({name}) AS {name}" for name in ["position", *self.counters]]
        aggregates += [f"min({sql}) AS {name}" for sql, name in lowest.items()]
        missing = {
            (
                name,
                place,
            ): f"-least(0L, {lowest[sql]}, {self.balance(self.nets[name], place)} - {int(place == SINK)})"
            for (name, place), sql in low_points.items()
        }
        return (
            self.count_labels(log).groupBy(*log.case).agg(*map(expr, aggregates)),
            missing,
        )


def _unpivot(
    rows: DataFrame,
    keep: Sequence[str],
    names: dict[str, list[str]],
    values: list[list[str]],
    columns: str,
) -> DataFrame:
    """One row per entry of `values`, a list of SQL for the `columns`, labelled with that entry of each of `names`."""
    entries = [f"{index}, {', '.join(entry)}" for index, entry in enumerate(values)]
    entries = entries or [", ".join(["-1", *["0L" for _ in columns.split(",")]])]
    stacked = rows.select(
        *keep,
        expr(f"stack({len(entries)}, {', '.join(entries)}) AS (_entry, {columns})"),
    )
    labels = [
        get(lit(texts).cast("array<string>"), "_entry").alias(name)
        for name, texts in names.items()
    ]
    return stacked.where("_entry >= 0").select(*labels, "*").drop("_entry")


def token_replay(log: EventLog, nets: dict[str, PetriNet]) -> DataFrame:
    """Per plain `net` and case: the `TOKEN_COUNTS`, the `unknown_events` that the net lacks, and `fitness`."""
    balances = _BalanceSqlBuilder(nets)
    cases, missing = balances.per_case(log)
    values = [
        [
            "1 + "
            + balances.weighted_count(
                {step.label: len(step.outputs) for step in net.transitions}
            ),
            "1 + "
            + balances.weighted_count(
                {step.label: len(step.inputs) for step in net.transitions}
            ),
            " + ".join(missing[name, place] for place in net.places),
            f"position - ({balances.weighted_count(dict.fromkeys(net.labels, 1))})",
        ]
        for name, net in nets.items()
    ]
    replayed = _unpivot(
        cases,
        log.case,
        {"net": list(nets)},
        values,
        "produced, consumed, missing, unknown_events",
    )
    replayed = replayed.withColumn("remaining", expr("produced + missing - consumed"))
    return replayed.select(
        "net",
        *log.case,
        *TOKEN_COUNT_COLUMNS,
        "unknown_events",
        replay_fitness().alias("fitness"),
    )


def count_place_deviations(log: EventLog, nets: dict[str, PetriNet]) -> DataFrame:
    """Per plain `net` and `place`: the tokens `missing` and `remaining` there, and the cases that they concern."""
    balances = _BalanceSqlBuilder(nets)
    cases, missing = balances.per_case(log)
    aggregates = {}
    values = []
    for (name, place), lacking in missing.items():
        left = (
            f"{balances.balance(nets[name], place)} - {int(place == SINK)} + {lacking}"
        )
        figures = [f"coalesce(sum({tokens}), 0)" for tokens in (lacking, left)]
        figures += [f"count_if({tokens} > 0)" for tokens in (lacking, left)]
        values.append(
            [aggregates.setdefault(sql, f"_total_{len(aggregates)}") for sql in figures]
        )
    totals = cases.selectExpr(
        "count(*)", *[f"{sql} AS {name}" for sql, name in aggregates.items()]
    )
    names = {
        "net": [name for name, _ in missing],
        "place": [place for _, place in missing],
    }
    return _unpivot(
        totals, [], names, values, "missing, remaining, cases_missing, cases_remaining"
    )


def find_first_violations(
    log: EventLog, nets: dict[str, PetriNet], event_id: str
) -> DataFrame:
    """Per plain `net` and case, the first event that finds an input place empty: its id, `activity` and `position`."""
    balances = _BalanceSqlBuilder(nets)
    aggregates, values = [count("*")], []
    for index, net in enumerate(nets.values()):
        overdrawn = " OR ".join(
            f"{balances.low_point(net, place)} < 0" for place in net.places
        )
        values.append([f"_{field}_{index}" for field in ("id", "label", "position")])
        for column, alias in zip([f"`{event_id}`", "_label", "position"], values[-1]):
            aggregates.append(
                expr(f"min_by({column}, IF({overdrawn}, position, NULL)) AS {alias}")
            )
    cases = balances.count_labels(log).groupBy(*log.case).agg(*aggregates)
    alerts = _unpivot(
        cases, log.case, {"net": list(nets)}, values, f"`{event_id}`, _label, position"
    )
    activity = get(
        lit(balances.labels).cast("array<string>"), expr("int(_label) - 1")
    ).alias("activity")
    return alerts.where("position IS NOT NULL").select(
        "net", *log.case, event_id, activity, "position"
    )


def summarize_replay(replayed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Trace counts, `log_fitness` as the plain mean over traces, and token totals."""
    return replayed.groupBy(*by).agg(
        count("*").alias("num_traces"),
        expr("count_if(missing = 0 AND remaining = 0) AS fitting_traces"),
        avg("fitness").alias("log_fitness"),
        *[
            total(name).alias(f"total_{name}_tokens")
            for name in ("missing", "consumed", "remaining", "produced")
        ],
    )
