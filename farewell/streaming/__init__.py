"""Structured Streaming versions of the jobs that must stay current as sheet
entries and vote-log lines arrive.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch to its own ``epoch=N`` folder with overwrite, so a batch replayed
after a failure replaces its own output and a restart neither loses nor
repeats an entry. Readers fold the epoch folders into the current table.
"""

from farewell.streaming.reactions import (
    read_current_reactions, read_season_scores, start_reactions_stream, start_season_scores_stream,
)
from farewell.streaming.entries import (
    read_daily_entries, read_windowed_scores, start_daily_entries_stream,
    start_windowed_scores_stream,
)
from farewell.streaming.sessions import read_sessions, start_sessions_stream
from farewell.streaming.lookup import extend_lookup, read_incremental_lookup, start_lookup_stream

__all__ = [
    "read_current_reactions", "read_season_scores", "start_reactions_stream",
    "start_season_scores_stream", "read_daily_entries", "read_windowed_scores",
    "start_daily_entries_stream", "start_windowed_scores_stream", "extend_lookup",
    "read_incremental_lookup", "start_lookup_stream", "read_sessions", "start_sessions_stream",
]
