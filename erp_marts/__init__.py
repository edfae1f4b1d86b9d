"""Spark marts for ERP, time-clock and spreadsheet extracts.

Sub-packages:

* ``sources`` - reading extracts with declared schemas, sheet exports, JDBC;
* ``operators`` - reusable DataFrame operators (current versions, lookups,
  document chains, source-to-target reconciliation, stored-table writes);
* ``functions`` - column expressions (text cleaning, dates, labels, HTML);
* ``plans`` - the marts themselves, one module per business area;
* ``streaming`` - Structured Streaming versions of the incremental jobs;
* ``jobs`` - one entry point per job, taking a session and an input folder.
"""

__version__ = "0.1.0"
