"""Jobs over the project tables: each reads the tables it needs from a folder
and runs the operators as one plan.  Beside each job is a DuckDB statement of
what it computes, used by the tests as an independent check."""
