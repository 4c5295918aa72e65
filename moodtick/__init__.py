"""moodtick: hourly social-media sentiment joined to coin prices, on Spark.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``,
``sinks``), end-to-end jobs (``plans``) and Structured Streaming jobs
(``streaming``).  Everything runs as Spark plans; Python only runs on
executors for the optional pretrained sentiment model and the raw-file lander.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]
