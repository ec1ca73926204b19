"""plantpulse: machine telemetry and event-stream jobs on Apache Spark.

Two pipelines sit at the core of the library:

* **Uptime**: decode JSON health checks from a topic, reject the ones that do
  not decode in full, and publish each machine's uptime (the day component of
  the calendar period since its last start) keyed by serial.
* **Window count**: count the records of an event topic per 10-second
  tumbling window of record time, publishing a changelog of running totals.

Every transform is a DataFrame-to-DataFrame function built from built-in
Spark expressions, so the same code serves batch tables and Structured
Streaming. Subpackages:

* ``functions``: column expressions (timestamps, periods, JSON checks).
* ``sources``: topic dumps and typed tables, batch and streaming.
* ``operators``: DataFrame transforms (validation, decoding, windows).
* ``streaming``: long-running jobs with checkpoints and idempotent sinks.
* ``plans``: named jobs that read a data folder and return a DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
