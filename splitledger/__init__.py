"""splitledger: recruiter sales-credit and commission reporting on Spark.

The library turns raw deal-form and configuration exports into staged
tables, per-role invoice credits, per-recruiter commission rows with running
totals, a fiscal and semi-monthly payroll calendar, payroll extensions and
data-quality reports.  Everything is a DataFrame -> DataFrame function built
from Spark's own operators, so Catalyst plans, prunes and pushes down the work.

Layout:

* ``sources``    - declared raw schemas, readers, sinks (views, atomic tables).
* ``functions``  - column expressions (keys, text parsing, pay dates, fiscal).
* ``operators``  - reusable DataFrame operators (row numbering, latest per key,
  unpivot, lookups, running totals, graph components, quality checks).
* ``plans``      - the pipelines: staging, invoice detail, commission, calendar,
  reports, payroll extensions, refresh jobs.
* ``streaming``  - Structured Streaming variants of the incremental jobs.
* ``jobs``       - entry points taking ``(spark, source_dir)``.
"""

__version__ = "0.1.0"
