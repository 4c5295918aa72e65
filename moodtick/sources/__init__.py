"""Readers: the landed tables, raw landed JSON, API responses, notices, snapshots
and ad-hoc report input."""
