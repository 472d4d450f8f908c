"""Incremental replanning: refit and re-allocate only brands whose cells changed.

Each micro-batch of new records updates the cells (a stateful aggregation in
update mode emits exactly the changed cells), then:

1. upserts the changed cells into ``<out>/cells``;
2. takes the brands those cells belong to, rebuilds their full current
   cells, and runs the planning job for them alone;
3. writes their new recommendation rows to ``<out>/recommendations`` and then
   the changed brands to ``<out>/changed_brands``, under the batch id.

The published table takes, per brand, the rows of the latest batch that
changed it, so a brand's rows are replaced all at once, a brand whose fit
became invalid publishes no rows, and an unchanged brand keeps its rows.
Replayed batches rewrite their own folders, so a restart neither loses nor
repeats a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendplan.config import DEFAULT_ALPHA, DEFAULT_BASE_SPEND
from spendplan.operators.cleaning import clean_records
from spendplan.operators.history import channel_period_totals
from spendplan.operators.lineage import materialize
from spendplan.operators.segments import join_on
from spendplan.plans.budget import BudgetPlan
from spendplan.streaming.changelog import latest_rows, read_log, rows_of_latest_change, write_batch
from spendplan.streaming.totals import CELL_KEYS, _trigger, record_stream

RECOMMENDATION_COLUMNS = ("brand", "scenario", "channel", "marginal_roi", "recommended_budget", "even_split_budget")


def start_replanning(
    spark: SparkSession,
    records_folder: str,
    budgets: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 10,
    available_now: bool = True,
    alpha: float = DEFAULT_ALPHA,
    base_spend: float = DEFAULT_BASE_SPEND,
    by: Sequence[str] = ("brand",),
) -> StreamingQuery:
    """Start the replanning stream; see the module docstring for its tables."""
    cells = channel_period_totals(clean_records(record_stream(spark, records_folder, files_per_batch)))

    def replan(batch: DataFrame, batch_id: int) -> None:
        # the batch itself is read once, as reading it again would update the state again; all else
        # runs in the caller's session, since a stream's own session doesn't adapt plans to the data
        write_batch(batch, f"{out}/cells", batch_id)
        changed = spark.read.schema(batch.schema).parquet(f"{out}/cells/batch_id={batch_id}").select(*by).distinct()
        if changed.isEmpty():
            return
        log = read_log(spark, f"{out}/cells").where(F.col("batch_id") <= batch_id)
        affected = materialize(latest_rows(join_on(log, changed, list(by), how="left_semi"), CELL_KEYS))
        plan = BudgetPlan(None, budgets, by=tuple(by), alpha=alpha, base_spend=base_spend, cells_rows=affected)
        write_batch(plan.recommendation_table(), f"{out}/recommendations", batch_id)
        # readers turn to the new rows only now, when all of them are there
        write_batch(changed, f"{out}/changed_brands", batch_id)
        affected.unpersist()

    return _trigger(
        cells.writeStream.outputMode("update").foreachBatch(replan).option("checkpointLocation", f"{checkpoint}/replan"),
        available_now,
    ).start()


def published_recommendations(spark: SparkSession, out: str, by: Sequence[str] = ("brand",)) -> DataFrame:
    """Per brand, the recommendation rows of the latest batch that changed it."""
    current = rows_of_latest_change(spark, f"{out}/recommendations", f"{out}/changed_brands", by)
    if current is None:
        return spark.createDataFrame(
            [], "brand string, scenario string, channel string, marginal_roi double, "
            "recommended_budget double, even_split_budget double"
        )
    return current.select(*RECOMMENDATION_COLUMNS)
