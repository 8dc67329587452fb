"""Streams over landed dump files and the tables they maintain."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pagetide import tables
from pagetide.functions import calendar as cal
from pagetide.operators import deliveries, domains, ranking, ranks_over_time, trends
from pagetide.plans.loading import load_dump_lines
from pagetide.schemas import DELIVERY, STORE_PARTITIONS
from pagetide.sources import store

# Number of page buckets of tables keyed by page.
PAGE_BUCKETS = 64

# Files taken per micro-batch.
FILES_PER_BATCH = 64

# Daily views as written; a marker row stands for its day, not for a page.
DAILY = ("view_date date, domain_code string, page_title string, views long, "
         "marker boolean")

BatchFn = Callable[[DataFrame, int], None]


def _run(spark: SparkSession, source: DataFrame, checkpoint: str, fn: BatchFn) -> None:
    query = (source.writeStream.foreachBatch(fn)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def delivery_stream(spark: SparkSession, landing: str,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Typed delivery files in arrival order (oldest modification time first)."""
    return (spark.readStream.schema(DELIVERY)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .option("maxFileAge", "36500d")
            .parquet(landing))


def _read_or_none(reader: Callable[[], DataFrame]) -> DataFrame | None:
    try:
        return reader()
    except AnalysisException as err:
        if store.is_missing(err):
            return None
        raise


def _store_batch(batch: DataFrame, latest: DataFrame, blacklist: DataFrame,
                 store_path: str) -> DataFrame:
    """Rank the batch's ``latest`` delivery of each hour and replace these hours in
    the store.  Batches arrive in landing order, so it is the latest so far.
    Returns the rows, checkpointed."""
    rows = ranking.top_pages_per_hour(batch, blacklist, latest=latest).checkpoint(eager=True)
    store.write_store(rows, store_path, latest.select("hour_ts"))
    return rows


def stream_hourly_ingest(spark: SparkSession, landing: str, blacklist: DataFrame,
                         store_path: str, checkpoint: str,
                         on_hours: Callable[[DataFrame, DataFrame], None] | None = None
                         ) -> DataFrame:
    """Ingest delivery files as they land into the page store.

    A file replaces every stored row of its hour.  ``on_hours`` is called
    after each batch with the rewritten hours (hour_ts, view_date, hour) and
    the batch's delivery rows, for tables maintained from the store.
    Returns the store.
    """
    tables.shared_dir(spark)
    pairs = ranking.usable_pairs(blacklist).checkpoint(eager=True)

    def batch_fn(batch: DataFrame, epoch: int) -> None:
        # Each use of a batch reads its files again, so its hours are kept.
        latest = deliveries.latest_deliveries(batch).checkpoint(eager=True)
        if latest.isEmpty():
            return
        _store_batch(batch, latest, pairs, store_path)
        if on_hours is not None:
            on_hours(latest.select("hour_ts").withColumns(cal.calendar_columns("hour_ts")), batch)

    _run(spark, delivery_stream(spark, landing), checkpoint, batch_fn)
    return store.scan_store(spark, store_path)


def stream_domain_hourly_totals(spark: SparkSession, landing: str, totals_path: str,
                                checkpoint: str) -> DataFrame:
    """Per-domain hourly totals kept current as deliveries land; a later
    delivery of an hour replaces that hour's totals."""
    tables.shared_dir(spark)

    def batch_fn(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        out = domains.domain_hourly_totals(batch).withColumns(
            cal.calendar_columns("hour_ts")).select(
            "hour_ts", "domain_code", "views", "bytes", "pages", "null_counts", "view_date",
            "hour")
        (out.repartition(*STORE_PARTITIONS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*STORE_PARTITIONS)
         .parquet(totals_path))

    _run(spark, delivery_stream(spark, landing), checkpoint, batch_fn)
    return (spark.read.parquet(totals_path)
            .select("hour_ts", "domain_code", "views", "bytes", "pages", "null_counts"))


def stream_delivery_audit(spark: SparkSession, landing: str, log_path: str,
                          checkpoint: str) -> DataFrame:
    """Per-hour delivery audit kept as files land.

    A log holds one row per delivery (hour, arrival, distinct rows),
    partitioned by hour; each batch rewrites the log of its hours as the
    union of what was logged and the new deliveries, so a replayed batch
    adds nothing.  The audit is computed from the log.
    """
    tables.shared_dir(spark)

    def batch_fn(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        new = (deliveries.distinct_rows(batch).groupBy(*deliveries.DELIVERY_KEYS)
               .agg(F.count(F.lit(1)).alias("rows")))
        new = new.withColumns(cal.calendar_columns("hour_ts")).select(
            "hour_ts", "landed_at", "rows", "view_date", "hour")
        old = _read_or_none(lambda: spark.read.schema(new.schema).parquet(log_path))
        if old is not None:
            old = old.join(new.select(*STORE_PARTITIONS).distinct(), STORE_PARTITIONS,
                           "left_semi").select(*new.columns)
            new = new.unionByName(old).dropDuplicates(["hour_ts", "landed_at"])
        new = new.checkpoint(eager=True)
        (new.repartition(*STORE_PARTITIONS).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*STORE_PARTITIONS)
         .parquet(log_path))

    _run(spark, delivery_stream(spark, landing), checkpoint, batch_fn)
    log = spark.read.parquet(log_path).select("hour_ts", "landed_at", "rows")
    return deliveries.audit_from_deliveries(log)


def _write_days(rows: DataFrame, path: str) -> None:
    (rows.repartition("view_date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("view_date").parquet(path))


def on_days(days: DataFrame) -> Column:
    """Whether a row belongs to one of ``days``, which are few, as literals: a scan
    then skips the folders of all other days, while a join would read them."""
    return F.col("view_date").isin(list({d.view_date for d in days.select("view_date").collect()}))


def _update_daily_views(hours: DataFrame, store_path: str, daily_path: str) -> None:
    """Recompute the days of ``hours`` from their stored hours and rewrite them whole.

    Each rewritten day also gets a marker row (null page) so that a day emptied by
    a correction is rewritten too; readers drop the markers.
    """
    stored = store.scan_store(hours.sparkSession, store_path).where(on_days(hours))
    daily = trends.daily_page_views(stored).withColumn("marker", F.lit(False))
    markers = hours.select("view_date").distinct().withColumn("marker", F.lit(True))
    _write_days(daily.unionByName(markers, allowMissingColumns=True), daily_path)


def stream_daily_page_views(spark: SparkSession, landing: str, blacklist: DataFrame,
                            store_path: str, daily_path: str, checkpoint: str) -> DataFrame:
    """Daily stored views per page, maintained as store hours arrive.

    After each batch, the days it touched are recomputed from their stored
    hours (a partition-pruned read of the store) and rewritten whole.
    """

    def on_hours(hours: DataFrame, batch: DataFrame) -> None:
        _update_daily_views(hours, store_path, daily_path)

    stream_hourly_ingest(spark, landing, blacklist, store_path, checkpoint, on_hours)
    return (spark.read.parquet(daily_path).where(~F.col("marker"))
            .select("view_date", "domain_code", "page_title", "views"))


def stream_spike_alerts(spark: SparkSession, landing: str, blacklist: DataFrame,
                        store_path: str, daily_path: str, alerts_path: str, checkpoint: str,
                        threshold: float = 3.0) -> DataFrame:
    """Spike alerts kept current as files land.

    A changed day d alters the scores of days d to d + 7, so those days are
    rescored from the daily totals of days d - 7 to d + 7 (partition-pruned)
    and rewritten whole, with marker rows so that an alert withdrawn by a
    late or corrected file disappears.
    """

    def on_hours(hours: DataFrame, batch: DataFrame) -> None:
        _update_daily_views(hours, store_path, daily_path)
        rescored = hours.select(F.explode(F.sequence(
            F.col("view_date"), F.date_add("view_date", 7))).alias("view_date")).distinct()
        context = rescored.select(F.explode(F.sequence(
            F.date_sub("view_date", 7), F.col("view_date"))).alias("view_date"))
        base = (spark.read.schema(DAILY).parquet(daily_path)
                .where(on_days(context) & ~F.col("marker")).drop("marker"))
        alerts = (trends.spike_scores(base, threshold).where(on_days(rescored))
                  .withColumn("marker", F.lit(False)))
        marks = rescored.withColumn("marker", F.lit(True))
        _write_days(alerts.unionByName(marks, allowMissingColumns=True), alerts_path)

    stream_hourly_ingest(spark, landing, blacklist, store_path, checkpoint, on_hours)
    return (spark.read.parquet(alerts_path).where(~F.col("marker"))
            .select("domain_code", "page_title", "view_date", "views", "base_days",
                    "base_mean", "base_std", "score"))


def page_bucket() -> F.Column:
    """Bucket of a page for tables keyed by page."""
    return F.pmod(F.xxhash64("domain_code", "page_title"), F.lit(PAGE_BUCKETS)).cast("int")


def _same_page(left: str, right: str) -> list[F.Column]:
    """Join condition on a page; null titles match."""
    return [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in trends.PAGE]


def _log_new_pages(fresh: DataFrame, log_path: str, epoch: int) -> None:
    """Log the pages of ``fresh``, one row each, that no earlier batch has logged.
    They stand under this batch's number, so that a batch run again replaces its
    own entries."""
    pages = fresh.select(*trends.PAGE)
    logged = _read_or_none(lambda: fresh.sparkSession.read.schema(
        "domain_code string, page_title string, batch long").parquet(log_path))
    if logged is not None:
        pages = pages.alias("p").join(logged.where(F.col("batch") < epoch).alias("l"),
                                      _same_page("p", "l"), "left_anti")
    (pages.withColumn("batch", F.lit(epoch)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(log_path))


def update_first_seen(fresh: DataFrame, hours: DataFrame, store_path: str,
                      first_path: str) -> None:
    """Bring the table of first hours up to date after ``hours`` were rewritten.

    ``fresh`` has one row per page now stored in them, with its first such hour.
    Known and fresh records meet once per page.  Only a page that has left its
    recorded first hour is looked up in the store, from that day on.  Buckets with
    a changed record are rewritten whole; each also gets a row without an hour,
    which readers leave out, so that one without pages is emptied.
    """
    spark = fresh.sparkSession
    schema = fresh.withColumn("bucket", F.lit(0)).schema
    known = _read_or_none(lambda: spark.read.schema(schema).parquet(first_path))
    if known is None:
        known = spark.createDataFrame([], schema)
    record = F.struct("first_hour", "first_rank", "first_views")
    rewritten = hours.select(F.col("hour_ts").alias("first_hour"), F.lit(True).alias("rewritten"))
    before = (known.where(F.col("first_hour").isNotNull())
              .join(F.broadcast(rewritten), "first_hour", "left")
              .select(*trends.PAGE, record.alias("old"),
                      F.when(F.col("rewritten").isNull(), record).alias("now")))
    pages = (before.unionByName(fresh.select(*trends.PAGE, record.alias("now")),
                                allowMissingColumns=True)
             .groupBy(*trends.PAGE).agg(F.min("old").alias("old"), F.min("now").alias("now"))
             .withColumn("bucket", page_bucket())
             .withColumn("has_left", F.col("now").isNull() | F.coalesce(
                 F.col("old.first_hour") < F.col("now.first_hour"), F.lit(False)))
             .checkpoint(eager=True))

    left = pages.where("has_left")
    # Without such pages, this is null and the store is not read.
    since = left.agg(F.min(F.to_date("old.first_hour")).alias("day")).first().day
    again = (store.scan_store(spark, store_path).where(F.col("view_date") >= F.lit(since))
             .alias("s").join(left.alias("l"), _same_page("s", "l"), "left_semi"))
    updated = (pages.where(~F.col("has_left")).select(*trends.PAGE, "now.*", "bucket")
               .unionByName(ranks_over_time.first_seen_in_store(again)
                            .withColumn("bucket", page_bucket())))
    changed = pages.where(~F.col("old").eqNullSafe(F.col("now"))).select("bucket").distinct()
    (updated.join(F.broadcast(changed), "bucket", "left_semi")
     .unionByName(changed, allowMissingColumns=True)
     .repartition("bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(first_path))


def stream_first_seen_in_store(spark: SparkSession, landing: str, blacklist: DataFrame,
                               store_path: str, first_path: str, log_path: str,
                               checkpoint: str) -> DataFrame:
    """Each page's first stored hour, kept current as files land.

    The log at ``log_path`` gets each page once, in the batch in which it first
    entered the store, and is never revised.  The returned table is: a late or
    corrected file can move a page's first hour or remove the page.
    """
    tables.shared_dir(spark)
    pairs = ranking.usable_pairs(blacklist).checkpoint(eager=True)

    def batch_fn(batch: DataFrame, epoch: int) -> None:
        latest = deliveries.latest_deliveries(batch).checkpoint(eager=True)
        if latest.isEmpty():
            return
        rows = _store_batch(batch, latest, pairs, store_path)
        fresh = ranks_over_time.first_seen_in_store(rows).checkpoint(eager=True)
        _log_new_pages(fresh, log_path, epoch)
        update_first_seen(fresh, latest.select("hour_ts"), store_path, first_path)

    _run(spark, delivery_stream(spark, landing), checkpoint, batch_fn)
    return (spark.read.parquet(first_path).where(F.col("first_hour").isNotNull())
            .select("domain_code", "page_title", "first_hour", "first_rank", "first_views"))


def raw_line_stream(spark: SparkSession, landing: str,
                    files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw lines of landed gzip dump files with their file name."""
    return (spark.readStream.option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").option("maxFileAge", "36500d").text(landing)
            .select(F.col("_metadata.file_name").alias("file_name"),
                    F.col("value").alias("line")))


def stream_landed_dump_files(spark: SparkSession, landing: str, blacklist: DataFrame,
                             store_path: str, quarantine_path: str,
                             checkpoint: str) -> DataFrame:
    """Ingest raw dump text files as they land: bad lines go to a quarantine
    (partitioned by file), good ones through the store rules into the store.
    A file replayed after a restart rewrites its own partitions only."""
    tables.shared_dir(spark)
    pairs = ranking.usable_pairs(blacklist).checkpoint(eager=True)

    def batch_fn(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        w = Window.partitionBy("file_name")
        lines = (batch.withColumn("_id", F.monotonically_increasing_id())
                 .withColumn("line_no", F.col("_id") - F.min("_id").over(w) + 1)
                 .select("file_name", "line_no", "line")).checkpoint(eager=True)
        load_dump_lines(lines, pairs, store_path, quarantine_path)

    _run(spark, raw_line_stream(spark, landing), checkpoint, batch_fn)
    return store.scan_store(spark, store_path)
