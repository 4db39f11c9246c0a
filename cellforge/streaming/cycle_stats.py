"""Per-cycle voltage and capacity statistics kept current as samples land.

A Structured Streaming query reads landed raw sample files; every micro-batch
is applied by ``foreachBatch``:

1. the (cell_id, cycle) keys that it touches are written down: those of the new rows and of the
   stored versions they replace, since a correction can move a sample to another cycle;
2. the batch is upserted into a curated state table (latest version per sample_id, see
   :mod:`cellforge.streaming.upsert`);
3. the touched keys' statistics are recomputed from the state table and written to the batch's own
   results folder. Readers take each key's row from its latest batch.

No step changes what another batch wrote, and each can be repeated, so a micro-batch replayed after a failure
leaves the same tables; the stream checkpoint records which files were consumed.
Minimum and maximum are not invertible under corrections, which is why the
statistics are recomputed from per-sample state rather than adjusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.sources.samples import latest_versions, normalize
from cellforge.sources.tables import CELL_SAMPLES
from cellforge.streaming import upsert

K = ["cell_id", "cycle"]
STATS = ["n_samples", "voltage_mean", "voltage_min", "voltage_max", "capacity_mean"]


def cycle_stats(samples: DataFrame) -> DataFrame:
    return (samples.where(F.col("cycle").isNotNull()).groupBy(*K).agg(
        F.count(F.lit(1)).alias("n_samples"), F.avg("voltage").alias("voltage_mean"),
        F.min("voltage").alias("voltage_min"), F.max("voltage").alias("voltage_max"),
        F.avg("capacity").alias("capacity_mean")))


class CycleStatsSink:
    """The foreachBatch function and the tables it maintains under ``root``.

    The sink owns ``root`` (state, touched keys, results and the stream checkpoint):
    give it a folder used for nothing else.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.state = upsert.CuratedTable(spark, f"{self.root}/state")
        self.results = f"{self.root}/results"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = f"mb{batch_id:08d}"
        touched_path = f"{self.root}/touched/{key}"
        if key not in self.state.applied():
            new_rows = normalize(latest_versions(batch)).select("sample_id", *K)
            replaced = self.state.stored().select("sample_id", *K).join(new_rows.select("sample_id"), "sample_id", "left_semi")
            (new_rows.select(*K).unionByName(replaced.select(*K)).where(F.col("cycle").isNotNull()).distinct()
             .write.mode("overwrite").parquet(touched_path))
            self.state.apply([key], batch.withColumn("batch", F.lit(key)))
        touched = self.spark.read.schema("cell_id string, cycle bigint").parquet(touched_path)
        # A key that lost all its samples gets a row without any, which hides its earlier one.
        fresh = touched.join(cycle_stats(self.state.read().join(touched, K, "left_semi")), K, "left").fillna(0, ["n_samples"])
        fresh.write.mode("overwrite").parquet(f"{self.results}/batch={batch_id}")
        if len(self.state.folders()[0]) > upsert.FOLDERS:
            self.state.compact()

    def read(self) -> DataFrame:
        schema = "cell_id string, cycle bigint, n_samples bigint, voltage_mean double, voltage_min double, " \
                 "voltage_max double, capacity_mean double, batch bigint"
        rows = self.spark.read.schema(schema).parquet(self.results)
        latest = rows.groupBy(*K).agg(*(F.max_by(c, "batch").alias(c) for c in STATS))
        return latest.where("n_samples > 0")


def start(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int = 8):
    """Start the stream over raw sample files in ``landing``; state and checkpoint live under ``root``."""
    sink = CycleStatsSink(spark, root)
    stream = (spark.readStream.schema(CELL_SAMPLES).option("maxFilesPerTrigger", max_files_per_trigger)
              .parquet(landing))
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint").trigger(availableNow=True).start())
    return query, sink


def run_until_caught_up(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int = 8) -> DataFrame:
    """Process everything landed so far (resuming from the checkpoint) and return the statistics."""
    query, sink = start(spark, landing, root, max_files_per_trigger)
    query.awaitTermination()
    return sink.read()
