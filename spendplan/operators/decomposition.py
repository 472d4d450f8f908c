"""Monthly revenue explained by the response model: baseline, channels, and the rest."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendplan.operators.model import ResponseFit, dot
from spendplan.operators.segments import drop_stand_in, join_on, keys


def revenue_decomposition(fit: ResponseFit) -> DataFrame:
    """by..., month, component (baseline, channel, unexplained), channel and revenue.

    A month's rows add up to its actual revenue. The periods' log-spend vectors
    are summed per month before they meet the coefficients.
    """
    k = keys(fit.by)
    months = fit.design.groupBy(*k, F.trunc(F.col("period").cast("date"), "month").alias("month")).agg(
        F.count("*").alias("n_periods"), F.sum("revenue").alias("actual"),
        vector_to_array(Summarizer.sum(array_to_vector(F.col("x")))).alias("x"))
    rows = join_on(months, fit.solutions.select(*k, "channels", "beta", "intercept"), k)
    baseline = F.col("intercept") * F.col("n_periods")

    def part(component: str, channel: Column, revenue: Column) -> Column:
        return F.struct(F.lit(component).alias("component"), channel.cast("string").alias("channel"), revenue.alias("revenue"))

    of_channels = F.transform(
        F.arrays_zip("channels", "beta", "x"), lambda z: part("channel", z["channels"], z["beta"] * z["x"]))
    whole = F.array(part("baseline", F.lit(None), baseline), part("unexplained", F.lit(None), F.col("actual") - baseline - dot(F.col("x"), F.col("beta"))))
    return drop_stand_in(rows.select(*k, "month", F.explode(F.concat(whole, of_channels)).alias("_part")).select(*k, "month", "_part.*"))
