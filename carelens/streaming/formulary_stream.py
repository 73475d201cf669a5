"""Keep the formulary-drug listing current as formulary extract files land.

``readStream`` picks up each new file in the landing folder exactly once,
however old it is (the file source records processed paths in the checkpoint,
so a file delivered again under the same name is skipped). Each micro-batch:

1. splits bad rows (blank formulary or drug id, non-integer tier) into a
   quarantine table with their file name;
2. counts the good rows per formulary, drug, tier and package and adds these
   counts to the stored ones of the same hash buckets of formularies;
3. writes the listings of those buckets anew from the counts.

No row of an earlier batch is read again: a batch costs as much as its own rows
and the counts of the formularies it delivers, however long the stream has run.

Each bucket has two slots for its counts. A batch reads the newest counts from
before it and writes to the other slot, so a batch replayed after a failure
finds what it found the first time and writes the same: nothing is lost or
counted twice, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.operators.coverage import formulary_drug, listings_of_counts, merged_counts, package_rows
from carelens.sources.extracts import COVERAGE_LAYOUTS, text_schema
from carelens.sources.staging import path_exists

BUCKETS = 256
BUCKET_TASKS = 4

COUNTS = ("FORMULARY_ID string, RXCUI string, tier int, NDC string, n bigint, pa boolean, st boolean, ql boolean, "
          "selected boolean, ql_amount string, ql_days string, batch_id bigint, slot int, bucket int")

# The file source ignores, and forgets, files this much older than the newest one: far beyond any stream's life.
MAX_FILE_AGE = "36500d"


def _bucket(buckets: int, formulary_col: str = "FORMULARY_ID") -> F.Column:
    return F.pmod(F.xxhash64(formulary_col), F.lit(buckets)).cast("int")


def bad_row(df: DataFrame) -> F.Column:
    """Rows that cannot be listed: blank ids or a tier that is not an integer."""
    tier = F.trim("TIER_LEVEL_VALUE")
    blank_id = (F.coalesce(F.trim("FORMULARY_ID"), F.lit("")) == "") | (F.coalesce(F.trim("RXCUI"), F.lit("")) == "")
    bad_tier = (F.coalesce(tier, F.lit("")) != "") & tier.try_cast("bigint").isNull()
    return blank_id | bad_tier


class FormularyStream:
    """The streaming job: landing folder in, listing table out."""

    def __init__(self, spark: SparkSession, landing_dir: str, out_dir: str, buckets: int = BUCKETS):
        self.spark = spark
        self.landing_dir = landing_dir
        self.out_dir = out_dir
        self.buckets = buckets
        self.counts_dir = os.path.join(out_dir, "package_counts")
        self.quarantine_dir = os.path.join(out_dir, "quarantine")
        self.listing_dir = os.path.join(out_dir, "formulary_drug")
        self.checkpoint = os.path.join(out_dir, "_checkpoint")

    def source(self) -> DataFrame:
        schema = text_schema(COVERAGE_LAYOUTS["formulary_ndc"])
        return (self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 64)
                .option("maxFileAge", MAX_FILE_AGE)
                .parquet(self.landing_dir).withColumn("source_file", F.input_file_name()))

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        tagged = batch.withColumn("_bad", bad_row(batch))
        self._overwrite(tagged.where("_bad").drop("_bad").withColumn("batch_id", F.lit(batch_id)), self.quarantine_dir, "batch_id")
        good = tagged.where(~F.col("_bad"))
        touched = [r[0] for r in good.select(_bucket(self.buckets)).distinct().collect()]
        if touched:
            self._add_counts(package_rows(good).withColumn("bucket", _bucket(self.buckets)), touched, batch_id)
            counts = self._counts(spark).where(F.col("bucket").isin(touched) & (F.col("batch_id") == batch_id))
            listing = listings_of_counts(counts).withColumn("bucket", _bucket(self.buckets, "formulary_id"))
            self._overwrite(listing, self.listing_dir, "bucket")

    def _add_counts(self, new: DataFrame, touched: list[int], batch_id: int) -> None:
        """Store the counts of the touched buckets with those of the batch added."""
        before = self._counts(new.sparkSession).where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id))
        # One row per bucket.
        latest = F.broadcast(before.groupBy("bucket").agg(F.max(F.struct("batch_id", "slot")).alias("latest"))
                             .select("bucket", "latest.*"))
        old = before.join(latest, ["bucket", "batch_id", "slot"]).select(*new.columns)
        # Rows move once: the tasks that add up a bucket's packages also write them. They are
        # few for each bucket, so a batch adds few files to it.
        rows = new.unionByName(old).withColumn("_part", F.pmod(F.xxhash64("RXCUI", "NDC"), F.lit(BUCKET_TASKS)))
        merged = (merged_counts(rows.repartition("bucket", "_part"), "bucket", "_part").drop("_part")
                  .join(F.broadcast(latest.select("bucket", F.col("slot").alias("_read"))), "bucket", "left")
                  .withColumn("slot", F.lit(1) - F.coalesce("_read", F.lit(1))).drop("_read")
                  .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        self._overwrite(merged, self.counts_dir, "slot", "bucket")

    def _overwrite(self, rows: DataFrame, path: str, *partitions: str) -> None:
        """Replace just the partitions that ``rows`` has."""
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))

    def _counts(self, spark: SparkSession) -> DataFrame:
        return _read(spark, self.counts_dir, T.StructType.fromDDL(COUNTS))

    def run(self, available_now: bool = True, timeout: float | None = None):
        """Process the files present now (or keep running when not ``available_now``)."""
        writer = (self.source().writeStream.foreachBatch(self._batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        query = writer.start()
        if available_now:
            query.awaitTermination(timeout)
        return query

    def listing(self) -> DataFrame:
        """Current listings; empty before the first good row."""
        columns = formulary_drug(self.spark.createDataFrame([], text_schema(COVERAGE_LAYOUTS["formulary_ndc"]))).schema
        return _read(self.spark, self.listing_dir, columns)

    def quarantine(self) -> DataFrame:
        """Rejected rows with their file and batch; empty when no row was bad."""
        columns = text_schema(COVERAGE_LAYOUTS["formulary_ndc"]).add("source_file", "string").add("batch_id", "integer")
        return _read(self.spark, self.quarantine_dir, columns)


def _read(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    """The named columns of a table that may have no files yet, which leaves no schema to find."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path).select(*columns.names)
