"""Structured Streaming forms of the jobs: classification on arrival, running
summaries and tallies, reject routing, upload intake, and first-N quota reports
over each group's first records."""

from cohortstats.streaming.jobs import (
    start_band_counts,
    start_classify,
    start_election_running,
    start_grade_quota,
    start_population_quota,
    start_quota_tally,
    start_reject_invalid,
    start_summary,
    start_token_intake,
)
from cohortstats.streaming.overdue import read_alerts, start_overdue
from cohortstats.streaming.quota import changed_firsts
from cohortstats.streaming.sinks import read_appended, read_upserts, write_epoch, write_upserts
from cohortstats.streaming.sources import stream_files, stream_table

__all__ = [
    "changed_firsts",
    "read_alerts",
    "read_appended",
    "read_upserts",
    "start_band_counts",
    "start_classify",
    "start_election_running",
    "start_grade_quota",
    "start_overdue",
    "start_population_quota",
    "start_quota_tally",
    "start_reject_invalid",
    "start_summary",
    "start_token_intake",
    "stream_files",
    "stream_table",
    "write_epoch",
    "write_upserts",
]
