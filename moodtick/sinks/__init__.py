"""Writers: the hourly history table, the snapshot store, raw landed JSON and
report CSVs."""
