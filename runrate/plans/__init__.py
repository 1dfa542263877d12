"""Job entry points. Each takes a SparkSession and an input directory and returns its result.

Other settings are keyword arguments, exposed as CLI options. Jobs that publish tables take
``output_dir``, the warehouse directory. The CLI requires it; an ad hoc run from Python may omit
it to publish to a new temporary directory. Each module has a companion ``<module>_sql`` with
reference queries for DuckDB, written for clarity rather than speed. The tests compare every
job's output with its reference query.
"""

from datetime import date

# Default as-of date for all jobs. No job reads the system clock.
REPORT_DATE = date(2025, 9, 30)
