"""cinesql: a Spark-native movie catalog, its analytical query library, and
execution-based grading of candidate SQL with run metrics.

Subpackages:

* ``sources``   -- the Parquet catalog (load, register, discover, describe,
  check, sync) and the benchmark inputs (cases, records).
* ``functions`` -- column expressions over SQL text and execution logs, and
  shipping of executor-side Python code with its tasks.
* ``operators`` -- statement guard, result comparison, SQL execution and
  grading, exact medians, and bounded staging of driver-produced rows.
* ``plans``     -- the catalog query library and the benchmark metric jobs.
* ``streaming`` -- incrementally maintained run metrics.

``python -m cinesql --list`` lists every job; see the README for running them.
"""

__version__ = "0.1.0"
