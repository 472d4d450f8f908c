"""Budget allocation under the fitted response model.

For a segment with coefficients beta_k >= 0 and a budget B >= 0, the plan
maximising sum_k beta_k * ln(1 + s_k) subject to s >= 0 and sum s <= B is
the water-filling solution of the KKT conditions (Boyd and Vandenberghe,
Convex Optimization, 5.5.3): with beta sorted descending,

    lambda = max over m of (beta_1 + ... + beta_m) / (B + m)
    s_k    = max(0, beta_k / lambda - 1)

and every funded channel ends with the same marginal return
beta_k / (1 + s_k) = lambda. When every beta is 0 all plans tie and the even
split B / K is returned. This is one running sum, one row number and one
partition-wide maximum -- no iteration and no Python. A window partition is
one (segment, scenario), i.e. at most K rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendplan.functions.formatting import fixed_text, round_cents
from spendplan.operators.segments import drop_stand_in, join_on, keys, with_keys


def usable_budgets(budgets: DataFrame) -> DataFrame:
    """Budget rows that can be planned: not null and not negative."""
    return budgets.filter(F.col("budget").isNotNull() & (F.col("budget") >= 0))


def water_fill(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``spend``, ``lam`` and ``n_channels`` to rows of (group..., channel, coefficient, budget).

    Each group is solved independently with its own budget.
    """
    group = list(group)
    whole = Window.partitionBy(*group)
    ordered = whole.orderBy(F.desc("coefficient"), F.asc("channel"))
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_ratio = (
        rows.withColumn("_m", F.row_number().over(ordered))
        .withColumn("_cum", F.sum("coefficient").over(running))
        .withColumn("_ratio", F.col("_cum") / (F.col("budget") + F.col("_m")))
    )
    solved = with_ratio.withColumn("lam", F.max("_ratio").over(whole)).withColumn(
        "n_channels", F.count(F.lit(1)).over(whole)
    )
    spend = F.when(
        F.col("lam") > 0,
        F.greatest(F.lit(0.0), F.col("coefficient") / F.col("lam") - F.lit(1.0)),
    ).otherwise(F.col("budget") / F.col("n_channels"))
    return solved.withColumn("spend", spend).drop("_m", "_cum", "_ratio")


def incremental_revenue(coefficient: str = "coefficient", spend: str = "spend"):
    """beta * ln(1 + spend): projected revenue of a spend, intercept excluded."""
    return F.col(coefficient) * F.log1p(F.col(spend))


def plan_rows(coefficients: DataFrame, budgets: DataFrame, by: Sequence[str], scenario: str = "scenario") -> DataFrame:
    """Coefficients of each segment paired with its usable budget rows."""
    k = keys(by)
    coefs = with_keys(coefficients, by).select(*k, "channel", "coefficient")
    b = with_keys(usable_budgets(budgets), by).select(*k, scenario, "budget")
    return join_on(coefs, b, k)


def optimal_plan(coefficients: DataFrame, budgets: DataFrame, by: Sequence[str] = ("brand",), scenario: str = "scenario") -> DataFrame:
    """Optimal spend per (by..., scenario, channel).

    Columns: by..., scenario, channel, coefficient, budget, n_channels, lam,
    spend (unrounded), incremental_revenue.
    """
    k = keys(by)
    solved = water_fill(plan_rows(coefficients, budgets, by, scenario), [*k, scenario])
    return drop_stand_in(
        solved.select(
            *k,
            scenario,
            "channel",
            "coefficient",
            "budget",
            "n_channels",
            "lam",
            "spend",
            incremental_revenue().alias("incremental_revenue"),
        )
    )


def even_split(plan: DataFrame) -> DataFrame:
    """The even plan B / K for the same rows as ``plan`` (from ``optimal_plan``)."""
    even = F.col("budget") / F.col("n_channels")
    return plan.withColumn("even_spend", even).withColumn(
        "even_revenue", F.col("coefficient") * F.log1p(even)
    )


def allocation_status(budgets: DataFrame, plan: DataFrame, by: Sequence[str] = ("brand",), scenario: str = "scenario") -> DataFrame:
    """One row per budget row: success, allocated and slack (null unless success)."""
    k = keys(by)
    totals = with_keys(plan, by).groupBy(*k, scenario).agg(F.sum("spend").alias("allocated"))
    joined = join_on(with_keys(budgets, by), totals, [*k, scenario], how="left", null_safe=k)
    return drop_stand_in(
        joined.select(
            *k,
            scenario,
            "budget",
            F.col("allocated").isNotNull().alias("success"),
            "allocated",
            (F.col("budget") - F.col("allocated")).alias("slack"),
        )
    )


def allocation_shares(plan: DataFrame, by: Sequence[str] = ("brand",), scenario: str = "scenario") -> DataFrame:
    """Each channel's percentage of the optimal and of the even plan."""
    k = keys(by)
    w = Window.partitionBy(*k, scenario)
    p = with_keys(plan, by)
    zero = F.col("budget") == 0
    return drop_stand_in(
        p.select(
            *k,
            scenario,
            "channel",
            F.when(~zero, F.lit(100.0) * F.col("spend") / F.sum("spend").over(w)).alias("optimal_share"),
            F.when(~zero, F.lit(100.0) / F.col("n_channels")).alias("even_share"),
        )
    )


def optimization_gain(plan: DataFrame, by: Sequence[str] = ("brand",), scenario: str = "scenario") -> DataFrame:
    """Optimal and even-split projected revenue and their difference per (segment, scenario)."""
    k = keys(by)
    e = with_keys(even_split(plan), by)
    return drop_stand_in(
        e.groupBy(*k, scenario)
        .agg(
            F.first("budget").alias("budget"),
            F.sum("spend").alias("optimal_spend"),
            F.sum("incremental_revenue").alias("optimal_revenue"),
            F.sum("even_revenue").alias("even_revenue"),
        )
        # the optimum can't be worse than the even split; rounding may say so
        .withColumn("gain", F.greatest(F.col("optimal_revenue") - F.col("even_revenue"), F.lit(0.0)))
    )


def marginal_roi(coefficients: DataFrame, base_spend: float = 100.0) -> DataFrame:
    """beta / (1 + base_spend) per channel, with its 3-decimal text."""
    mroi = F.col("coefficient") / F.lit(1.0 + float(base_spend))
    return coefficients.withColumn("marginal_roi", mroi).withColumn(
        "marginal_roi_text", fixed_text(F.col("marginal_roi"), 3)
    )


def rank_channels(mroi: DataFrame, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Rank channels within each segment by marginal ROI, best first, ties by name."""
    k = keys(by)
    w = Window.partitionBy(*k).orderBy(F.desc("marginal_roi"), F.asc("channel"))
    return drop_stand_in(
        with_keys(mroi, by).select(*k, "channel", "marginal_roi", F.row_number().over(w).alias("rank"))
    )


def recommendations(plan: DataFrame, mroi: DataFrame, by: Sequence[str] = ("brand",), scenario: str = "scenario") -> DataFrame:
    """Plan rows with marginal ROI and the displayed (cent-rounded) budgets."""
    k = keys(by)
    m = with_keys(mroi, by).select(*k, "channel", "marginal_roi", "marginal_roi_text")
    joined = join_on(with_keys(plan, by), m, [*k, "channel"], null_safe=k)
    return drop_stand_in(
        joined.select(
            *k,
            scenario,
            "channel",
            "marginal_roi",
            "marginal_roi_text",
            round_cents(F.col("spend")).alias("recommended_budget"),
            round_cents(F.col("budget") / F.col("n_channels")).alias("even_split_budget"),
        )
    )


def marginal_return_at_plan(plan: DataFrame) -> DataFrame:
    """beta / (1 + spend): revenue from one more dollar at the recommended spend."""
    return plan.withColumn("marginal_return", F.col("coefficient") / (F.lit(1.0) + F.col("spend")))


def break_even_spend(coefficients: DataFrame) -> DataFrame:
    """Spend where the marginal return falls to 1: max(0, beta - 1), with its revenue."""
    be = F.greatest(F.lit(0.0), F.col("coefficient") - F.lit(1.0))
    return coefficients.withColumn("break_even_spend", be).withColumn(
        "incremental_revenue_at_break_even", F.col("coefficient") * F.log1p(F.col("break_even_spend"))
    )


def profitable_budget_limit(coefficients: DataFrame, budgets: DataFrame, by: Sequence[str] = ("brand",), baseline: str = "baseline") -> DataFrame:
    """Largest budget worth spending per segment, against its baseline budget."""
    k = keys(by)
    be = with_keys(break_even_spend(coefficients), by)
    limits = be.groupBy(*k).agg(
        F.sum("break_even_spend").alias("budget_limit"),
        F.sum("incremental_revenue_at_break_even").alias("revenue_at_limit"),
    )
    base = with_keys(budgets, by).filter(F.col("scenario") == baseline).select(
        *k, F.col("budget").alias("baseline_budget")
    )
    joined = join_on(limits, base, k, how="left")
    return drop_stand_in(
        joined.withColumn("over_limit", F.col("baseline_budget") > F.col("budget_limit"))
    )


BUDGET_FACTORS = (0.25, 0.5, 0.75, 1.0, 1.25, 1.5, 2.0, 3.0)  # multiples of the baseline budget


def budget_response_curve(coefficients: DataFrame, budgets: DataFrame, by: Sequence[str] = ("brand",),
                          factors: Sequence[float] = BUDGET_FACTORS, baseline: str = "baseline") -> DataFrame:
    """Optimal revenue and marginal return at multiples of each segment's baseline budget."""
    k = keys(by)
    base = with_keys(usable_budgets(budgets), by).filter(F.col("scenario") == baseline)
    ladder = base.select(
        *k, F.explode(F.array(*[F.lit(float(f)) for f in factors])).alias("factor"), "budget"
    ).withColumn("budget", F.col("factor") * F.col("budget"))
    plan = with_keys(optimal_plan(coefficients, drop_stand_in(ladder), by, scenario="factor"), by)
    return drop_stand_in(
        plan.groupBy(*k, "factor").agg(
            F.first("budget").alias("budget"),
            F.sum("incremental_revenue").alias("optimal_revenue"),
            F.max(F.col("coefficient") / (F.lit(1.0) + F.col("spend"))).alias("marginal_return"),
        )
    )


SPEND_LADDER = (0.0, 1000.0, 10000.0, 50000.0, 100000.0, 250000.0, 500000.0, 1000000.0)  # USD


def channel_response_curves(coefficients: DataFrame, levels: Sequence[float] = SPEND_LADDER) -> DataFrame:
    """Projected revenue and marginal return of each channel at fixed spend levels."""
    exploded = coefficients.withColumn(
        "spend", F.explode(F.array(*[F.lit(float(s)) for s in levels]))
    )
    return exploded.withColumn("incremental_revenue", incremental_revenue()).withColumn(
        "marginal_return", F.col("coefficient") / (F.lit(1.0) + F.col("spend"))
    )


def score_spend_plans(plan_lines: DataFrame, coefficients: DataFrame, fitted_segments: DataFrame,
                      by: Sequence[str] = ("brand",)) -> DataFrame:
    """Projected revenue of proposed plans against the optimum for the same total.

    plan_lines: plan_id, by..., channel, spend. fitted_segments: by... of
    segments with a fit. A channel the segment's model lacks has beta 0.
    """
    k = keys(by)
    lines = with_keys(plan_lines, by)
    per_channel = lines.groupBy("plan_id", *k, "channel").agg(
        F.sum("spend").alias("spend"),
        F.count(F.when(F.col("spend").isNull(), F.lit(1))).alias("_nulls"),
        F.count(F.when(F.col("spend") < 0, F.lit(1))).alias("_negatives"),
    )
    coefs = with_keys(coefficients, by).select(*k, "channel", "coefficient")
    scored = join_on(per_channel, coefs, [*k, "channel"], how="left", null_safe=k)
    plans = scored.groupBy("plan_id", *k).agg(
        F.sum("spend").alias("total_spend"),
        F.sum("_nulls").alias("_nulls"),
        F.sum("_negatives").alias("_negatives"),
        F.sum(F.coalesce(F.col("coefficient"), F.lit(0.0)) * F.log1p("spend")).alias("_projected"),
    )
    fitted = with_keys(fitted_segments, by).select(*k).withColumn("_fitted", F.lit(True))
    plans = join_on(plans, fitted, k, how="left")
    valid = (F.col("_nulls") == 0) & (F.col("_negatives") == 0) & F.col("_fitted").isNotNull()
    plans = plans.withColumn("total_spend", F.when(F.col("_nulls") == 0, F.col("total_spend"))).withColumn(
        "_valid", F.coalesce(valid, F.lit(False))
    )
    budgets = plans.filter("_valid").select(*k, F.col("plan_id"), F.col("total_spend").alias("budget"))
    best = with_keys(optimal_plan(coefficients, drop_stand_in(budgets), by, scenario="plan_id"), by)
    optimum = best.groupBy("plan_id").agg(F.sum("incremental_revenue").alias("optimal_revenue"))
    out = join_on(plans, optimum, ["plan_id"], how="left", null_safe=[])
    projected = F.when(F.col("_valid"), F.col("_projected"))
    optimal = F.when(F.col("_valid"), F.col("optimal_revenue"))
    return drop_stand_in(
        out.select(
            "plan_id",
            *k,
            "total_spend",
            projected.alias("projected_revenue"),
            optimal.alias("optimal_revenue"),
            F.when(F.col("_valid"), F.greatest(optimal - projected, F.lit(0.0))).alias("gap"),
        )
    )


def historical_mix_gain(gain: DataFrame, coefficients: DataFrame, channel_history: DataFrame,
                        by: Sequence[str] = ("brand",), scenario: str = "scenario") -> DataFrame:
    """Optimal revenue against keeping each segment's historical channel mix at the same budget."""
    k = keys(by)
    hist = with_keys(channel_history, by).select(*k, "channel", F.col("spend").alias("hist_spend"))
    w = Window.partitionBy(*k)
    mix = hist.withColumn("_total", F.sum("hist_spend").over(w)).withColumn(
        "share", F.try_divide("hist_spend", "_total")
    )
    coefs = with_keys(coefficients, by).select(*k, "channel", "coefficient")
    mix = join_on(mix, coefs, [*k, "channel"], null_safe=k)
    g = with_keys(gain, by).select(*k, scenario, "budget", "optimal_revenue")
    rows = join_on(g, mix, k)
    agg = rows.groupBy(*k, scenario).agg(
        F.first("optimal_revenue").alias("optimal_revenue"),
        F.first("_total").alias("_total"),
        F.min("share").alias("_min_share"),
        F.sum(F.col("coefficient") * F.log1p(F.col("budget") * F.col("share"))).alias("_mix"),
    )
    ok = (F.col("_total") > 0) & (F.col("_min_share") >= 0)
    mix_revenue = F.when(ok, F.col("_mix"))
    return drop_stand_in(
        agg.select(
            *k,
            scenario,
            "optimal_revenue",
            mix_revenue.alias("mix_revenue"),
            F.when(ok, F.greatest(F.col("optimal_revenue") - F.col("_mix"), F.lit(0.0))).alias("gain_vs_mix"),
        )
    )


def financial_summary(gain: DataFrame, by: Sequence[str] = ("brand",), scenario: str = "scenario") -> DataFrame:
    """Two rows per (segment, scenario): the optimized and the even_split strategy."""
    k = keys(by)
    g = with_keys(gain, by)

    def roi(rev, inv):
        return F.when(inv != 0, rev / inv)

    optimized = F.struct(
        F.lit("optimized").alias("strategy"),
        F.col("optimal_revenue").alias("projected_revenue"),
        F.col("optimal_spend").alias("budget_invested"),
        roi(F.col("optimal_revenue"), F.col("optimal_spend")).alias("incremental_roi"),
        F.lit(None).cast("double").alias("value_add"),
    )
    even = F.struct(
        F.lit("even_split").alias("strategy"),
        F.col("even_revenue").alias("projected_revenue"),
        F.col("budget").alias("budget_invested"),
        roi(F.col("even_revenue"), F.col("budget")).alias("incremental_roi"),
        F.col("gain").alias("value_add"),
    )
    return drop_stand_in(g.select(*k, scenario, F.inline(F.array(optimized, even))))


def financial_summary_display(summary: DataFrame, by: Sequence[str] = ("brand",), scenario: str = "scenario") -> DataFrame:
    """The financial summary as printed: money, ROI and gain as text."""
    from spendplan.functions.formatting import money_text

    value_add = F.when(
        F.col("strategy") == "even_split",
        F.concat(F.lit("+$"), fixed_text(F.col("value_add"), 2, grouping=True)),
    ).otherwise(F.lit(""))
    return summary.select(
        *by,
        scenario,
        "strategy",
        money_text(F.col("projected_revenue")).alias("projected_incremental_revenue"),
        money_text(F.col("budget_invested")).alias("total_budget_invested"),
        F.coalesce(fixed_text(F.col("incremental_roi"), 2), F.lit("")).alias("incremental_roi"),
        F.coalesce(value_add, F.lit("")).alias("optimization_value_add"),
    )


PORTFOLIO_BUCKETS = 256  # ranges of coefficient values that prefix sums are split into


def water_level(coefficients: DataFrame, budget: float, buckets: int = PORTFOLIO_BUCKETS) -> tuple[float, int]:
    """(lambda, number of pairs) of one water-filling over every row of ``coefficients``.

    lambda = max over m of (beta_1 + ... + beta_m) / (B + m) over all rows
    sorted by beta descending. Rows with equal beta are merged first (the
    maximum is reached at the end of a run of equal values), then the
    running sums are computed per quantile range of beta and shifted by the
    totals of the ranges above -- so no task sorts the whole list, and the
    driver reads only the range bounds and two numbers.
    """
    values = coefficients.groupBy("coefficient").agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    bounds = values.agg(F.percentile_approx("coefficient", probs, 10 * buckets)).first()[0] or []
    bounds = sorted(set(float(b) for b in bounds))
    above = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<double>")
    ranged = values.withColumn("_range", F.size(F.filter(above, lambda b: b > F.col("coefficient"))))
    local = Window.partitionBy("_range").orderBy(F.desc("coefficient")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranged = ranged.withColumn("_m", F.sum("_n").over(local)).withColumn(
        "_cum", F.sum(F.col("coefficient") * F.col("_n")).over(local)
    )
    # one row per range: at most ``buckets`` rows, so a single ordered window is bounded
    totals = ranged.groupBy("_range").agg(
        F.sum("_n").alias("_range_n"), F.sum(F.col("coefficient") * F.col("_n")).alias("_range_sum")
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        F.coalesce(F.sum("_range_n").over(earlier), F.lit(0)).alias("_m0"),
        F.coalesce(F.sum("_range_sum").over(earlier), F.lit(0.0)).alias("_cum0"),
    )
    ends = ranged.join(F.broadcast(offsets), "_range")
    ratio = (F.col("_cum0") + F.col("_cum")) / (F.lit(float(budget)) + F.col("_m0") + F.col("_m"))
    row = ends.agg(F.max(ratio).alias("lam"), F.sum("_n").alias("n")).first()
    return float(row["lam"] or 0.0), int(row["n"] or 0)


def portfolio_allocation(coefficients: DataFrame, budgets: DataFrame, baseline: str = "baseline") -> DataFrame:
    """Split the sum of the baseline budgets across every (segment, channel) pair at once."""
    total = usable_budgets(budgets).filter(F.col("scenario") == baseline).agg(F.sum("budget")).first()[0]
    budget = float(total or 0.0)
    lam, n = water_level(coefficients, budget)
    if lam > 0:
        spend = F.greatest(F.lit(0.0), F.col("coefficient") / F.lit(lam) - F.lit(1.0))
    else:
        spend = F.lit(budget / n if n else 0.0)
    return coefficients.withColumn("spend", spend).withColumn("incremental_revenue", incremental_revenue())
