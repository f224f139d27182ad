"""eventide: event-time analytics on Spark DataFrames and Structured Streaming.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``eventide.functions`` - column expressions (strict integer parsing, epoch-millisecond
  windows and formatting, tokenizers, order-dependent folds).
* ``eventide.operators`` - DataFrame operators built from those expressions: watermarks and
  lateness, windowed and keyed aggregation, window joins, keyed tables, telemetry and
  engagement records.
* ``eventide.sources`` - readers and writers: text folders, broker topics, replay of a table
  as a stream, routed, retrying and console sinks.
* ``eventide.streaming`` - Structured Streaming jobs with per-key state and checkpoints.
* ``eventide.plans`` - named jobs that read the input tables from a folder and return results.
"""

__version__ = "0.1.0"
