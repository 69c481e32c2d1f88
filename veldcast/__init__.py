"""veldcast: a Spark-native warehouse for location-based weather observations.

Landed forecast envelopes and archive responses (nested JSON bodies) are
validated, quarantined, flattened into typed hourly and daily tables with
first-write-wins semantics, summarised into gold reports, checked with
declarative data-quality rules and exported as dashboard extracts.

Layout:

* ``functions``  - column expressions (rounding, time parsing, weather codes,
  distributed ranking, size-checked broadcast).
* ``sources``    - explicit-schema readers, archive body parsing, landing
  files and the executor-side fetcher.
* ``operators``  - ``DataFrame -> DataFrame`` building blocks.
* ``plans``      - compositions of operators over a data folder, and the
  batch jobs that write the warehouse.
* ``streaming``  - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
