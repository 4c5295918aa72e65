"""Column expressions: hours and times, coin tags, the lexicon scorer, numbers
and display strings.  All are built-in Spark expressions (no Python UDFs)."""
