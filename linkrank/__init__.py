"""Link ranking over wiki revision histories, as Spark DataFrame jobs.

Sub-packages: ``functions`` (column expressions), ``sources`` (tables, text
export, rank state, sinks), ``operators`` (snapshots, graphs, the rank loop and
other building blocks), ``plans`` (runnable jobs) and ``streaming``
(Structured Streaming jobs).
"""
