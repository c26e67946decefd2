"""The cleaning chain shared by all booking profiles.

A chain frame carries every row of the run: live itineraries
(``reason_code`` NULL) and rows rejected on the way, each with the ``stage``
that rejected it. Steps only touch live rows, so the frame is one linear plan
between stage writes and rows are conserved by construction.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.itinerary import (REJECT_RULES, SPLIT_RULES, align_itineraries, apply_reject_rule,
                                           apply_split_rule, split_on_date_gap)
from skyledger.operators.validate import VERDICT_COLUMNS, settle_verdicts, with_verdicts
from skyledger.sources.lasting import output_table


@dataclass(frozen=True)
class Profile:
    """How one booking source is cleaned.

    key:        source row key column (its text is the row's first ``id``).
    airline:    column checked by the airline-code audit.
    identity:   columns that, with every slot, identify a duplicate segment.
    route:      ordered route steps: split rules ``a``-``l``, rejection rules
                ``x1``-``x12`` and ``revalidate`` (validation again with the
                repeated-airport check first). A step of several sources is a
                dict from rule to the values of ``source`` it applies to.
    """

    name: str
    key: str
    airline: str
    identity: tuple[str, ...]
    route: tuple[str | dict[str, list[str]], ...] = field(default_factory=tuple)
    flight_style: str = "alpha"


PACKED = Profile(
    name="packed", key="record_id", airline="airline_code",
    identity=("ticket_no", "invoice_refund_id"),
    route=("k", "x10", "h", "i", "j", "x11", "d", "e", "revalidate", "a", "c", "x12", "b"),
)

SLOTS = Profile(
    name="slots", key="booking_id", airline="supplier_code",
    identity=("pnr_no", "pax_name"),
    route=("x6", "d", "b", "c", "x7", "a", "x8", "x9"),
)

RETURNS = replace(SLOTS, name="returns", route=("x1", "a", "b", "x2"))

SHORT = replace(SLOTS, name="short", route=("d", "x3", "b", "c", "x4", "a"))

LONG = replace(SLOTS, name="long", identity=("pax_name", "pnr_no", "supplier_code", "document_ref"),
               route=("l", "x5", "d", "c", "b", "a"))


def start_chain(df: DataFrame, key: str, id_col: str | None = None, parent_col: str | None = None) -> DataFrame:
    """Add lineage and verdict columns to source itinerary rows."""
    rid = F.col(id_col) if id_col else F.col(key).cast("string")
    parent = F.col(parent_col) if parent_col else F.lit(None).cast("string")
    cols = [c for c in df.columns if c not in ("id", "parent_id")]
    return df.select(*cols, rid.alias("id"), parent.alias("parent_id"),
                     F.lit(1).alias("part_no"),
                     F.lit(None).cast("string").alias("reason_code"),
                     F.lit(None).cast("string").alias("reason_detail"),
                     F.lit(None).cast("string").alias("stage"))


def split_stage(chain: DataFrame, profile: Profile, max_gap_days: int = 1) -> DataFrame:
    """Align lists, reject impossible rows, split on calendar-day gaps."""
    aligned = align_itineraries(chain, profile.flight_style, stage="split")
    return split_on_date_gap(aligned, max_gap_days)


def check_stage(chain: DataFrame, profile: Profile, repeated_airports_first: bool = False, only: Column | None = None) -> DataFrame:
    """Add the verdicts of the validation to live rows, which stay as they are."""
    return with_verdicts(chain, profile.airline, list(profile.identity), repeated_airports_first, only=only)


def settle_stage(checked: DataFrame, profile: Profile, store, stage: str = "validate", name: str = "validate") -> DataFrame:
    """The validation's outcome, from the written rows of :func:`check_stage`."""
    materialize = None if store is None else (lambda again: store.write(again, f"{name}-verdicts-repeated"))
    return settle_verdicts(checked, [profile.key, "part_no", "id"], stage=stage, materialize=materialize)


def merged_route(routes: dict[str, tuple[str, ...]]) -> tuple[dict[str, list[str]], ...]:
    """One list of steps for rows of several sources, each with its own route:
    the sources' first steps together, then their second ones, and so on."""
    steps = []
    for i in range(max(map(len, routes.values()))):
        rules: dict[str, list[str]] = {}
        for source, route in routes.items():
            if i < len(route):
                rules.setdefault(route[i], []).append(source)
        steps.append(rules)
    return tuple(steps)


def route_step(chain: DataFrame, step: str | dict[str, list[str]], profile: Profile, store=None,
               name: str = "route", only: Column | None = None, number: int | None = None) -> DataFrame:
    """Apply one step, to the rows of ``only`` if given. ``number`` is the step's
    place in the route, for rows that note the steps they belong to. ``revalidate``
    settles the verdicts that rows already have."""
    if isinstance(step, dict):
        for rule in sorted(step, key="revalidate".__ne__):
            chain = route_step(chain, rule, profile, store, f"{name}-{rule}", F.col("source").isin(*step[rule]), number)
        return chain
    if step == "revalidate":
        if "_v" not in chain.columns:
            chain = check_stage(chain, profile, repeated_airports_first=True, only=only)
        again = settle_stage(chain, profile, store, stage="route", name=name)
        return again if number is None else again.withColumn("_until", F.when(F.col("reason_code").isNotNull(), F.lit(number)))
    if number is not None:
        there = F.col("_until").isNull()
        only = there if only is None else there & only
    if step in SPLIT_RULES:
        return apply_split_rule(chain, SPLIT_RULES[step], only, number)
    if step in REJECT_RULES:
        return apply_reject_rule(chain, REJECT_RULES[step], stage="route", only=only, step=number)
    raise ValueError(f"unknown route step {step!r}")


def step_result(rows: DataFrame, number: int) -> DataFrame:
    """What step ``number`` left, from ``rows`` that note the steps they belong to."""
    found = rows.filter((F.col("_since") <= number) & (F.coalesce("_until", F.lit(number)) >= number))
    reason = {c: F.when(F.col("_until") == number, F.col(c)) for c in ("stage", "reason_code", "reason_detail")}
    return found.withColumns(reason).drop("_since", "_until", *VERDICT_COLUMNS)


def route_stage(chain: DataFrame, profile: Profile, store, prefix: str = "route", before: str | None = None) -> DataFrame:
    """Run the profile's route steps in order, each readable as its own stage.

    Most rows pass most steps unchanged. So the steps up to the next validation are
    one pass, which writes each row once with the first and the last step that has
    it, rows replaced by their pieces included, and the verdicts of the validation to
    come. Only live rows go on to the next pass; rejected ones join the result at the
    end. The clean rows alone are readable as ``<prefix>-clean``, and all rows that
    the passes hold as rejected as ``<prefix>-rejected``.

    ``before`` names the step that ``chain`` is the unwritten outcome of. Its rows,
    rejected ones included, are then written with the first pass and readable by
    that name; those it rejected are not part of the result.
    """
    validates = ["revalidate" in ([step] if isinstance(step, str) else step) for step in profile.route]
    starts = [i for i, again in enumerate(validates) if again or i == 0]
    done, refused = [], []
    for start, end in zip(starts, [*starts[1:], len(profile.route)]):
        names, rejected = {}, F.lit(None).cast("int")
        if before is not None and start == 0:
            names[0], rejected = before, F.when(F.col("reason_code").isNotNull(), F.lit(0))
        chain = chain.withColumns({"_since": F.lit(min(names, default=start + 1)), "_until": rejected})
        for i, step in enumerate(profile.route[start:end], start=start + 1):
            names[i] = f"{prefix}-{i:02d}-{step if isinstance(step, str) else '-'.join(step)}"
            chain = route_step(chain, step, profile, store, names[i], number=i)
        if end < len(profile.route):
            step, there = profile.route[end], F.col("_until").isNull()
            there = there if isinstance(step, str) else there & F.col("source").isin(*step["revalidate"])
            chain = check_stage(chain, profile, repeated_airports_first=True, only=there)
        rows = store.write(chain, f"{prefix}-{start + 1:02d}-to-{end:02d}")
        store.views.update({name: step_result(rows, i) for i, name in names.items()})
        refused.append(rows.filter(F.col("reason_code").isNotNull()).drop("_since", "_until", *VERDICT_COLUMNS))
        done.append(rows.filter(F.col("reason_code").isNotNull() & (F.coalesce("_until", F.lit(1)) > 0)).drop("_since", "_until", *VERDICT_COLUMNS))
        chain = rows.filter(F.col("reason_code").isNull() & F.col("_until").isNull()).drop("_since", "_until")
    store.views[f"{prefix}-clean"] = chain
    store.views[f"{prefix}-rejected"] = reduce(DataFrame.unionByName, refused)
    return reduce(DataFrame.unionByName, done, chain)


def clean_chain(source: DataFrame, profile: Profile, store, max_gap_days: int = 1,
                id_col: str | None = None, parent_col: str | None = None) -> dict[str, DataFrame]:
    """Split, validate and route stages of one profile.

    Returns the stage frames as written: ``split`` (all rows after the date
    split), ``validate`` (rows that reached validation), ``route`` (rows that
    reached the route rules) and ``result`` (final clean rows and every
    rejected row, one frame). ``clean`` and ``rejected`` are the two parts of
    ``result``: the clean rows are read from the last stage alone, the rejected
    ones from each stage once.
    """
    chain = start_chain(source, profile.key, id_col, parent_col)
    checked = store.write(check_stage(split_stage(chain, profile, max_gap_days), profile), "split")
    split = store.views["split"] = checked.drop(*VERDICT_COLUMNS)
    validated = settle_stage(checked.filter(F.col("reason_code").isNull()), profile, store)
    if profile.route:
        routed = route_stage(validated, profile, store, before="validate")
        validated, clean, refused = (store.read(name) for name in ("validate", "route-clean", "route-rejected"))
    else:
        validated = store.write(validated, "validate")
        routed = clean = validated.filter(F.col("reason_code").isNull())
        refused = validated.filter(F.col("reason_code").isNotNull())
    result = (split.filter(F.col("reason_code").isNotNull())
              .unionByName(validated.filter(F.col("reason_code").isNotNull()))
              .unionByName(routed))
    return {"split": split, "validate": validated, "route": routed, "result": result,
            "clean": clean, "rejected": split.filter(F.col("reason_code").isNotNull()).unionByName(refused)}


def keep_cleaned(spark: SparkSession, data_dir: str, name: str, result: DataFrame) -> DataFrame:
    """Replace the job's lasting tables of clean itineraries and of rejected rows
    by those of ``result``, and return both together."""
    return keep_parts(spark, data_dir, name, result.filter(F.col("reason_code").isNull()), result.filter(F.col("reason_code").isNotNull()))


def keep_parts(spark: SparkSession, data_dir: str, name: str, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """:func:`keep_cleaned` for clean and rejected rows that are read from stages of
    their own, so that neither table's write reads what only the other needs."""
    kept = output_table(spark, data_dir, f"{name}-itineraries").replace(clean.select(*rejected.columns))
    return kept.unionByName(output_table(spark, data_dir, f"{name}-rejects").replace(rejected))
