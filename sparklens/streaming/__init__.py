"""Streaming versions of the daily ledger flow and the daily active players."""

from .daily import ledger_stream_daily_flow, run_upserting, session_stream_daily_active

__all__ = ["ledger_stream_daily_flow", "run_upserting", "session_stream_daily_active"]
