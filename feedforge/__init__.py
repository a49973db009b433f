"""feedforge: parking-feed import, cleaning, validation and export as Spark jobs.

The package turns archives and streams of raw facility and occupancy payloads
(JSON, GeoJSON, CSV, XML, RSS, HTML and workbooks) into clean, validated tables.

Layout:

* ``functions``  - Column expressions (IDs, numbers, times, vocabularies, geometry).
* ``sources``    - readers: table loading, payload scanning and format parsers.
* ``operators``  - DataFrame-to-DataFrame operators (cleaning, validation, joins,
  aggregation, ordered operations, audits, exports).
* ``plans``      - end-to-end jobs that read named tables from a directory.
* ``streaming``  - Structured Streaming ingestion jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
