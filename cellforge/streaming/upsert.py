"""A curated sample table maintained by upserts keyed on sample_id (merge on read).

Every write goes to a new folder under ``data/``. A record in ``log/`` then says which folder that is and which load
batches it holds; folders without a record don't count. Readers resolve the latest version per sample_id (greatest
loaded_at; equal loaded_at means the same row) with one aggregate keyed by sample_id, so the merge is
commutative and idempotent: applying a batch twice leaves the same table. ``compact`` writes the resolved table to a
folder of its own, whose record replaces all earlier ones.

A log record is one small file that appears whole or not at all, and no file is ever changed. A job that
stops at any point therefore leaves the table as it was before or after its step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cellforge.functions.parsing import is_bad_decimal
from cellforge.sources.samples import CURATED_COLUMNS, latest_versions, normalize
from cellforge.sources.tables import CELL_SAMPLES

LOG = "version bigint, folder string, batches array<string>, replaces boolean, at timestamp"
#: Waiting load days that are written by one job.
DAYS_AT_ONCE = 200
#: Folders from which readers resolve versions before the table is compacted.
FOLDERS = 8


class CuratedTable:
    """Upsertable curated sample table under ``root``, a folder used for nothing else, with a log of applied batches.

    One job writes to it at a time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.log = f"{self.root}/log"

    def _records(self) -> list:
        try:
            return self.spark.read.schema(LOG).parquet(self.log).orderBy("version").collect()
        except AnalysisException:  # nothing was written yet
            return []

    def folders(self) -> tuple[list[str], list[str]]:
        """The folders that make up the table, and those that compaction has replaced, which may be deleted."""
        live, replaced = [], []
        for r in self._records():
            if r.replaces:
                replaced, live = replaced + live, []
            live.append(r.folder)
        return live, replaced

    def stored(self) -> DataFrame:
        """Every stored version, unresolved, with its batch and the text of an unparseable voltage."""
        live, _ = self.folders()
        empty = self._normalized(self.spark.createDataFrame([], CELL_SAMPLES)).withColumn("batch", F.lit(""))
        return self.spark.read.schema(empty.schema).parquet(*(f"{self.root}/data/{f}" for f in live)) if live else empty

    def read(self) -> DataFrame:
        """The curated rows: latest version per sample_id."""
        return latest_versions(self.stored().select(*CURATED_COLUMNS))

    def quarantine(self) -> DataFrame:
        """Unparseable voltage readings of the latest versions, with their raw text."""
        latest = latest_versions(self.stored())
        return latest.where(F.col("voltage_text").isNotNull()).select("sample_id", "cell_id", "loaded_at", "voltage_text", "batch")

    def applied(self) -> set[str]:
        return {b for r in self._records() for b in r.batches}

    @staticmethod
    def _normalized(raw: DataFrame, *extra) -> DataFrame:
        return normalize(raw, extra=[F.when(is_bad_decimal(F.col("voltage")), F.col("voltage")).alias("voltage_text"), *extra])

    def _commit(self, rows: DataFrame, batches: list[str], replaces: bool = False) -> None:
        folder = uuid.uuid4().hex
        rows.write.parquet(f"{self.root}/data/{folder}")
        version = 1 + max((r.version for r in self._records()), default=0)
        record = self.spark.createDataFrame([(version, folder, batches, replaces)], "version bigint, folder string, batches array<string>, replaces boolean")
        record.withColumn("at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(self.log)

    def apply(self, batches: list[str], raw: DataFrame, batch: str = "batch") -> None:
        """Add the rows of some load batches, which column ``batch`` of ``raw`` tells apart, in one step."""
        self._commit(self._normalized(raw, F.col(batch).alias("batch")), batches)

    def compact(self) -> None:
        """Write the resolved versions to a folder of their own, which takes the place of all others."""
        self._commit(latest_versions(self.stored()), [], replaces=True)


def load_days(raw: DataFrame) -> list[str]:
    """Calendar days of loaded_at in order (one small aggregate)."""
    return [r["d"].isoformat() for r in
            raw.select(F.to_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]


def merge_late_samples(spark: SparkSession, raw: DataFrame, root: str, days: list[str] | None = None,
                       days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """Apply raw samples to the curated table by load day, in day order.

    Days already in the log are skipped, so a rerun after a stop resumes after the last complete step. A backlog is
    worked off in steps of ``days_at_once`` days; a daily run takes one step of one day. The table is compacted
    once it has more than ``FOLDERS`` folders.
    """
    table = CuratedTable(spark, root)
    done = table.applied()
    waiting = [d for d in (days if days is not None else load_days(raw)) if d not in done]
    for i in range(0, len(waiting), days_at_once):
        step = waiting[i : i + days_at_once]
        start, end = (F.lit(d).cast("timestamp_ntz") for d in (step[0], step[-1]))
        day = F.to_date("loaded_at").cast("string")
        rows = raw.where((F.col("loaded_at") >= start) & (F.col("loaded_at") < end + F.expr("INTERVAL 1 DAY"))).where(day.isin(step))
        table.apply(step, rows.withColumn("batch", day))
        if len(table.folders()[0]) > FOLDERS:
            table.compact()
    return table.read()
