"""skyledger: booking-to-claims analytics on Spark.

The package turns messy travel-agency booking exports into clean itineraries,
standard flight legs and compensation verdicts, and classifies saved
flight-status feeds, all as Spark DataFrame jobs.

Layout:

* ``functions``  - Column-level helpers (text, flight numbers, dates, arrays).
* ``sources``    - readers and writers: tables, raw export files, workbooks,
                   status JSON, stage storage and CSV exports.
* ``operators``  - DataFrame -> DataFrame operators (itineraries, validation,
                   legs, jurisdictions, journeys, claims, status, reports).
* ``plans``      - end-to-end jobs that compose operators over named tables.
* ``streaming``  - incremental classification of the status feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
