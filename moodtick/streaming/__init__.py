"""Structured Streaming jobs over files as they land.

Stateful results are written as per-batch change sets under
``<table>/batch_id=<n>``; a replayed batch overwrites its own folder, so output
is exactly-once across restarts, and ``latest_by_key`` folds the changes into
the current state.
"""
