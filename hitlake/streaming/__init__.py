"""Structured Streaming: message deduplication, live reports and their runner.

Live reports are stateful aggregations in ``complete`` mode. Each comes with
a finishing step (a rank, a top-k, a total) that runs on every emitted
micro-batch inside ``foreachBatch`` and overwrites a snapshot folder, so a
replayed batch after a failure rewrites the same snapshot.
"""
from hitlake.streaming.live import LIVE_REPORTS, LiveReport
from hitlake.streaming.runner import await_all, read_snapshot, start_report, start_reports

__all__ = ["LIVE_REPORTS", "LiveReport", "await_all", "read_snapshot", "start_report", "start_reports",
           ]
