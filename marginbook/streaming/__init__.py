"""Structured Streaming jobs that incrementally update tables and resume from checkpoints."""

from marginbook.streaming.ad_share import stream_subject_ad_share
from marginbook.streaming.alerts import stream_low_stock_alerts
from marginbook.streaming.editing import stream_change_activity, stream_edit_sessions
from marginbook.streaming.summaries import stream_monthly_summary, stream_weekly_summary
from marginbook.streaming.upserts import stream_plan_upserts, stream_sheet_upserts

__all__ = [
    "stream_change_activity",
    "stream_edit_sessions",
    "stream_low_stock_alerts",
    "stream_monthly_summary",
    "stream_plan_upserts",
    "stream_sheet_upserts",
    "stream_subject_ad_share",
    "stream_weekly_summary",
]
