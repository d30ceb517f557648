"""Streaming jobs over a catalog folder.

Each job streams a table of the catalog root from its first row, runs until
every available row is processed (``availableNow``), and returns what its
sink holds, read back in batch. Output, checkpoints and snapshots go to a
fresh folder under the session's checkpoint folder. Run with a
``processingTime`` trigger instead, the same plans keep running as the
tables grow, and a restart on the same checkpoint resumes without repeating
or skipping a row.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.plans.audit import corrupt_messages
from hitlake.plans.exports import headline_reports, publish_csv
from hitlake.plans.ingest import ingest
from hitlake.plans.jobs import country_remap
from hitlake.schema import LAKE_COLUMNS
from hitlake.sources.catalog import file_stream, run_dir, table_path
from hitlake.sources.lake import append_lake, read_lake
from hitlake.sources.topic import read_messages
from hitlake.streaming import live
from hitlake.streaming.alerts import WRITE_LOG, lost_writes
from hitlake.streaming.changes import changed_views, view_changes
from hitlake.streaming.dedup import stream_dedup
from hitlake.streaming.recent import drop_recent_repeats, rocksdb_state
from hitlake.streaming.runner import AVAILABLE_NOW, await_all, latest_snapshot, read_snapshot, start_report, start_reports
from hitlake.streaming.visits import ended_visits


def topic_stream(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """The recorded topic ``hit_messages`` of ``root``, replayed as a stream.

    Decoding costs far more than reading. With ``partitions``, every
    micro-batch is dealt out to so many tasks before it is parsed, for topics
    of few partitions or files; this lasts as long as the stream runs.
    """
    stream = read_messages(spark, "parquet", path=table_path(root, "hit_messages"))
    return stream.repartition(partitions) if partitions else stream


def lake_stream(spark: SparkSession, root: str) -> DataFrame:
    """The lake table ``session_lake`` of ``root`` as a stream from its first row."""
    return read_lake(spark, table_path(root, "session_lake"), streaming=True).select(*LAKE_COLUMNS)


def _run_append(stream: DataFrame, job: str, spark: SparkSession, fmt: str = "parquet") -> DataFrame:
    run = run_dir(spark, job)
    await_all([append_lake(stream, f"{run}/out", f"{run}/checkpoint", fmt)])
    return spark.read.format(fmt).load(f"{run}/out")


def read_topic_messages(spark: SparkSession, root: str) -> DataFrame:
    """Every message of the topic once, columns unchanged."""
    out = _run_append(topic_stream(spark, root), "topic-copy", spark)
    return out.select("partition", "offset", "timestamp", "timestampType", "topic", "key", "value")


TOPIC_MESSAGES_SQL = ('SELECT "partition", "offset", "timestamp", "timestampType", topic, "key", "value" '
                      "FROM hit_messages")


def tail_lake_stream(spark: SparkSession, root: str) -> DataFrame:
    """Every lake row once, repeats kept, through a checkpointed stream."""
    return _run_append(lake_stream(spark, root), "lake-tail", spark).select(*LAKE_COLUMNS)


def append_lake_checkpointed(spark: SparkSession, root: str) -> DataFrame:
    """Append the lake stream to a new lake folder, stop, restart on the same checkpoint, read back.

    The restart finds no new input and commits nothing, so the folder holds
    each input row exactly once.
    """
    run = run_dir(spark, "lake-append")
    for _ in range(2):
        await_all([append_lake(lake_stream(spark, root), f"{run}/lake", f"{run}/checkpoint")])
    return read_lake(spark, f"{run}/lake").select(*LAKE_COLUMNS)


def ingest_topic_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """Decode, type and clean every message into lake rows; repeats stay."""
    rows = ingest(topic_stream(spark, root, spark.sparkContext.defaultParallelism), country_remap(spark, root))
    return _run_append(rows, "ingest", spark).select(*LAKE_COLUMNS)


def ingest_topic_dedup_to_lake(spark: SparkSession, root: str) -> DataFrame:
    """As ``ingest_topic_to_lake``, with each resent payload processed once."""
    rows = ingest(topic_stream(spark, root, spark.sparkContext.defaultParallelism), country_remap(spark, root), dedup=True)
    return _run_append(rows, "ingest-dedup", spark).select(*LAKE_COLUMNS)


def stream_dedup_hits(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct payload, with the position and timestamp of one copy."""
    out = stream_dedup(topic_stream(spark, root)).select("partition", "offset", "timestamp", "value")
    return _run_append(out, "dedup", spark)


def stream_dedup_within_watermark(spark: SparkSession, root: str, within: timedelta = timedelta(hours=12)) -> DataFrame:
    """Drop resent messages, remembering those of the last ``within`` by the messages' own time.

    The state holds no more than the messages of that time, however long the
    topic. A repeat of an older message passes again, but no first copy is lost.
    """
    out = drop_recent_repeats(topic_stream(spark, root), within).select("partition", "offset", "timestamp", "value")
    with rocksdb_state(spark):
        return _run_append(out, "dedup-recent", spark)


def _live(spark: SparkSession, root: str, make) -> DataFrame:
    report = make(lake_stream(spark, root))
    run = run_dir(spark, report.name)
    await_all([start_report(report, f"{run}/snapshot", f"{run}/checkpoint", AVAILABLE_NOW)])
    return read_snapshot(spark, report, f"{run}/snapshot")


def live_traffic_totals(spark: SparkSession, root: str) -> DataFrame:
    """All-history hits and distinct visitors, kept up to date."""
    return _live(spark, root, live.live_traffic_totals)


def live_visitors_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per channel grouping, kept up to date."""
    return _live(spark, root, live.live_visitors_by_channel)


def live_top_products_by_views(spark: SparkSession, root: str) -> DataFrame:
    """Top five ranks of products by page views, kept up to date."""
    return _live(spark, root, live.live_top_products_by_views)


def live_top_products_by_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The five products with the most distinct visitors, kept up to date."""
    return _live(spark, root, live.live_top_products_by_visitors)


def live_hits_by_channel(spark: SparkSession, root: str) -> DataFrame:
    """Hits per channel grouping, kept up to date."""
    return _live(spark, root, live.live_hits_by_channel)


def live_unique_visitors_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per country, kept up to date."""
    return _live(spark, root, live.live_unique_visitors_by_country)


def live_page_views_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Page views of every product, kept up to date."""
    return _live(spark, root, live.live_page_views_by_product)


def live_unique_viewers_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Distinct viewing visitors of every product, kept up to date."""
    return _live(spark, root, live.live_unique_viewers_by_product)


def live_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hits and estimated distinct visitors of every hour, kept up to date."""
    return _live(spark, root, live.live_hourly_traffic)


def start_live_reports(spark: SparkSession, root: str) -> DataFrame:
    """Start the four headline live reports together and wait for them.

    Returns one row per report: its name, the folder of its latest snapshot,
    and how many rows that snapshot holds.
    """
    run = run_dir(spark, "live-reports")
    reports = [make(lake_stream(spark, root)) for make in live.LIVE_REPORTS.values()]
    queries = start_reports(reports, run, AVAILABLE_NOW)
    await_all(queries.values())
    parts = [read_snapshot(spark, r, f"{run}/{r.name}/snapshot")
             .agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(r.name).alias("report"), F.lit(latest_snapshot(spark, f"{run}/{r.name}/snapshot")).alias("snapshot"), "rows")
             for r in reports]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catch_up_live_reports(spark: SparkSession, lake_path: str, work: str, files: int) -> DataFrame:
    """Bring the four headline live reports up to date on a long lake, at most ``files`` files a micro-batch.

    Checkpoints and results are kept in ``work``; a repeated call goes on from
    there, and readers find the last complete results at any time. Returns all
    results in one table, one row per figure: report, metric, name (the channel
    or product, NULL for totals) and value.
    """
    stream = read_lake(spark, lake_path, streaming=True, maxFilesPerTrigger=str(files)).select(*LAKE_COLUMNS)
    reports = [make(stream) for make in live.LIVE_REPORTS.values()]
    await_all(start_reports(reports, work, AVAILABLE_NOW).values())
    figures = []
    for report in reports:
        result = read_snapshot(spark, report, f"{work}/{report.name}/snapshot")
        name = next((F.col(c) for c, kind in result.dtypes if kind == "string"), F.lit(None).cast("string"))
        figures += [result.select(F.lit(report.name.removeprefix("live_")).alias("report"), F.lit(c).alias("metric"), name.alias("name"), F.col(c).alias("value"))
                    for c, kind in result.dtypes if kind == "bigint"]
    return reduce(DataFrame.unionByName, figures)


def alert_lost_writes(spark: SparkSession, topic_path: str, log_path: str, work: str, files: int = 100) -> DataFrame:
    """Watch a recorded topic and the lake's write log, and return every alarm so far.

    Each micro-batch takes at most ``files`` files of either. Checkpoint and alarms
    are kept in ``work``; a repeated call goes on from there.
    """
    limit = {"maxFilesPerTrigger": str(files)}
    log = file_stream(spark, log_path, WRITE_LOG, **limit)
    alarms = lost_writes(read_messages(spark, "parquet", path=topic_path, **limit), log)
    await_all([append_lake(alarms, f"{work}/alarms", f"{work}/checkpoint")])
    return spark.read.schema(alarms.schema).parquet(f"{work}/alarms")


def report_ended_visits(spark: SparkSession, lake_path: str, work: str, files: int = 100) -> DataFrame:
    """Follow a lake and return every visit that has ended so far.

    Each micro-batch takes at most ``files`` files. Checkpoint and visits are kept
    in ``work``; a repeated call goes on from there and repeats no visit.
    """
    visits = ended_visits(read_lake(spark, lake_path, streaming=True, maxFilesPerTrigger=str(files)))
    await_all([append_lake(visits, f"{work}/visits", f"{work}/checkpoint")])
    return spark.read.schema(visits.schema).parquet(f"{work}/visits")


def publish_view_changes(spark: SparkSession, lake_path: str, work: str, files: int = 100) -> DataFrame:
    """Follow a lake, write the products whose page views changed, and return all that was written so far.

    Each micro-batch takes at most ``files`` files. Checkpoint and table are kept in
    ``work``; a repeated call goes on from there and counts nothing twice.
    """
    stream = read_lake(spark, lake_path, streaming=True, maxFilesPerTrigger=str(files))
    await_all([append_lake(changed_views(stream), f"{work}/views", f"{work}/checkpoint", output_mode="update")])
    return view_changes(spark.read.parquet(f"{work}/views"))


def start_ingest(spark: SparkSession, topic_path: str | None, country_map, lake_path: str, checkpoint: str,
                 dedup: bool = False, topic_format: str = "parquet", lake_format: str = "parquet",
                 trigger: dict | None = None, **options: str):
    """Start the topic-to-lake ingest: decode, clean and append each micro-batch.

    ``topic_format="kafka"`` subscribes to the broker named in ``options``;
    a file format replays a recorded topic folder. Restarted on the same
    ``checkpoint``, the ingest resumes after the last committed batch.
    """
    stream = read_messages(spark, topic_format, path=topic_path, **options)
    rows = ingest(stream, country_map, dedup=dedup)
    return append_lake(rows, lake_path, checkpoint, lake_format, trigger=trigger)


def start_quarantine(spark: SparkSession, topic_path: str | None, quarantine_path: str, checkpoint: str,
                     topic_format: str = "parquet", trigger: dict | None = None, **options: str):
    """Start a stream that sets corrupt messages aside, unchanged, in a folder of their own.

    It runs beside the ingest with its own checkpoint, so the lake is not
    touched and each corrupt message is written once.
    """
    stream = read_messages(spark, topic_format, path=topic_path, **options)
    return append_lake(corrupt_messages(stream), quarantine_path, checkpoint, trigger=trigger)


def replay_csv_to_reports(spark: SparkSession, csv_path: str, country_map, work: str) -> DataFrame:
    """Replay CSV exports through a file-backed topic into a lake, then run the four reports."""
    publish_csv(spark, csv_path, "parquet", path=f"{work}/topic")
    await_all([start_ingest(spark, f"{work}/topic", country_map, f"{work}/lake", f"{work}/checkpoint")])
    return headline_reports(read_lake(spark, f"{work}/lake").select(*LAKE_COLUMNS))
