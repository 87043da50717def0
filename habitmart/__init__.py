"""habitmart: habit-tracker backups and screen-time exports into a star schema, on Spark.

Many people back up a habit tracker (SQLite ``habits`` and ``repetitions``) and export
screen time from a phone app as wide sheets (one row per app and device, one column per
day).  The package picks each owner's newest snapshot, reshapes and normalises its content
with built-in Spark expressions, and publishes a mart of two fact tables and a calendar
dimension, plus data-quality reports and analyses that relate habits to screen time.

Sub-packages:

* ``functions`` - column expressions: durations, Polish day headers, epoch dates, calendar.
* ``sources``   - snapshot listings, candidate discovery, newest-snapshot choice, file decoders.
* ``operators`` - DataFrame -> DataFrame transforms for habits, usage, quality and analysis.
* ``plans``     - jobs that read, transform and publish: ingest, mart build, refresh.
* ``streaming`` - Structured Streaming jobs that keep facts current as snapshots arrive.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
