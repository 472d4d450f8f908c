"""Response models kept current while records arrive, each line counted by its latest version.

A restated line replaces what it said before: its old figures leave the sums
and the new ones enter, even if the line moved to another date, channel or
brand, or is no longer usable. Each micro-batch writes, under its id,

1. ``<out>/lines``: the lines whose current version changed, with the version replaced;
2. ``<out>/cells``: what that adds to and takes from the sums per brand, period and channel;
3. ``<out>/models``: new models of the brands whose sums changed, and at last ``<out>/changed_brands``.

A batch reads only what earlier batches wrote and replaces its own folders
when it is replayed, so stops and restarts neither lose nor repeat one. The
models don't depend on how records are dealt into batches or on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendplan.config import DEFAULT_ALPHA
from spendplan.operators.curation import campaign_attributes, channel_names, curated_history
from spendplan.operators.lineage import materialize
from spendplan.operators.model import fit_response_model
from spendplan.operators.records import VERSION_ORDER
from spendplan.operators.segments import join_on
from spendplan.streaming.changelog import read_log, rows_of_latest_change, write_batch
from spendplan.streaming.totals import CELL_KEYS, _trigger, record_stream

MODEL_SCHEMA = "brand string, channel string, coefficient double, intercept double, r2 double, n_records bigint"
BROADCAST_IDS = 3_000_000  # up to so many ids are sent to every executor, so that other lines needn't be shuffled
# most significant first when versions of a line are compared
_VERSION = (*VERSION_ORDER, "Campaign_ID", "Brand", "Region")


def repeated_lines(batch: DataFrame, earlier: DataFrame | None) -> DataFrame:
    """Record_ID of the lines of ``batch`` that it holds more than once or that came before; nothing but ids is shuffled."""
    ids = batch.select("Record_ID", F.lit(True).alias("_new"))
    if earlier is not None:
        ids = ids.unionByName(earlier.select("Record_ID", F.lit(False).alias("_new")))
    return ids.groupBy("Record_ID").agg(F.count("*").alias("_n"), F.max("_new").alias("_new")).where("_new and _n > 1").select("Record_ID")


def changed_lines(batch: DataFrame, earlier: DataFrame | None, repeated: DataFrame) -> DataFrame:
    """Lines of ``batch`` with a newer version than any before: Record_ID, ``line`` and the version ``replaced`` (or null).

    ``earlier``: what this function returned for the batches before. Only
    ``repeated`` lines are compared; the others pass as they are.
    """
    def latest(versions: DataFrame, name: str) -> DataFrame:
        return join_on(versions, repeated, ["Record_ID"], how="left_semi").groupBy("Record_ID").agg(F.max("line").alias(name))

    arrived = batch.select("Record_ID", F.struct(*_VERSION).alias("line"))
    none = F.lit(None).cast(arrived.schema["line"].dataType).alias("replaced")
    once, again = join_on(arrived, repeated, ["Record_ID"], how="left_anti").select("*", none), latest(arrived, "line")
    if earlier is None:
        return once.unionByName(again.select("*", none))
    return once.unionByName(join_on(again, latest(earlier, "replaced"), ["Record_ID"], how="left").where("replaced is null or line > replaced"))


def cell_changes(lines: DataFrame, attributes: DataFrame) -> DataFrame:
    """What ``lines`` (as :func:`changed_lines` gives them) change in the cells: brand, period, channel, spend, revenue, n_rows."""
    signed = F.array(F.struct(F.lit(1).alias("Sign"), F.col("line").alias("v")), F.struct(F.lit(-1).alias("Sign"), F.col("replaced").alias("v")))
    versions = lines.select("Record_ID", F.inline(signed)).where("v is not null").select("Record_ID", "Sign", "v.*")
    names = channel_names(versions.select(F.col("Channel_Used").alias("channel")), attributes)
    return curated_history(versions, attributes, names, carry=("Sign",)).groupBy(*CELL_KEYS).agg(
        F.sum(F.col("sign") * F.col("cost")).alias("spend"), F.sum(F.col("sign") * F.col("revenue")).alias("revenue"),
        F.sum("sign").alias("n_rows"))


def brand_models(cells: DataFrame, alpha: float) -> DataFrame:
    """The columns of ``MODEL_SCHEMA`` for every brand of ``cells`` that can be fitted."""
    fit = fit_response_model(cells, alpha=alpha)
    about = join_on(fit.status.select("brand", "r2"), cells.groupBy("brand").agg(F.sum("n_rows").alias("n_records")), ["brand"])
    return join_on(fit.coefficients, about, ["brand"]).select("brand", "channel", "coefficient", "intercept", "r2", "n_records")


def start_response_models(
    spark: SparkSession,
    records_folder: str,
    campaigns: DataFrame,
    out: str,
    checkpoint: str,
    files_per_batch: int = 10,
    available_now: bool = True,
    alpha: float = DEFAULT_ALPHA,
) -> StreamingQuery:
    """Start the stream that keeps the tables of the module docstring; read the models with :func:`current_models`."""
    records = record_stream(spark, records_folder, files_per_batch).select("Record_ID", *_VERSION)

    def refit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        log = read_log(session, f"{out}/lines")
        earlier = None if log is None else log.where(F.col("batch_id") < batch_id)
        repeated = materialize(repeated_lines(batch, earlier))
        few = repeated.count() <= BROADCAST_IDS
        write_batch(changed_lines(batch, earlier, F.broadcast(repeated) if few else repeated), f"{out}/lines", batch_id)
        repeated.unpersist()
        lines = session.read.parquet(f"{out}/lines/batch_id={batch_id}")
        write_batch(cell_changes(lines, campaign_attributes(campaigns)), f"{out}/cells", batch_id)
        changed = session.read.parquet(f"{out}/cells/batch_id={batch_id}").select("brand").distinct()
        changes = join_on(read_log(session, f"{out}/cells").where(F.col("batch_id") <= batch_id), changed, ["brand"], how="left_semi")
        cells = materialize(changes.groupBy(*CELL_KEYS).agg(
            F.sum("spend").alias("total_spend"), F.sum("revenue").alias("total_revenue"), F.sum("n_rows").alias("n_rows")).where("n_rows > 0"))
        write_batch(brand_models(cells, alpha), f"{out}/models", batch_id)
        # readers turn to the new models only now, when all of them are there
        write_batch(changed, f"{out}/changed_brands", batch_id)

    return _trigger(
        records.writeStream.foreachBatch(refit).option("checkpointLocation", f"{checkpoint}/response"), available_now).start()


def current_models(spark: SparkSession, out: str) -> DataFrame:
    """One row per brand and channel: coefficient, intercept, r2 and n_records, the brand's lines in the history."""
    models = rows_of_latest_change(spark, f"{out}/models", f"{out}/changed_brands", ["brand"])
    return spark.createDataFrame([], MODEL_SCHEMA) if models is None else models.drop("batch_id")
