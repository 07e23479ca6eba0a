"""Activity cadence on Spark.

Given a table of timestamped events (commits) and a table that maps each
entity (repository) to its categories (languages), the package computes how
often events happen per category and day, and the reports, checks and
rollups that go with it.  Every operator takes and returns DataFrames and is
planned by Catalyst; nothing collects rows to the driver.

Subpackages:

* ``sources``   -- reading tables, flattening nested records, ORC snapshots,
                   JSON export files.
* ``functions`` -- column expressions: day labels, name canonicalisation.
* ``operators`` -- reusable relational building blocks: the skew-safe fan-out
                   join, ordered scans that never put a whole key in one task,
                   the gap metric, reports, rollups, data-quality checks,
                   graph labelling.
* ``plans``     -- the end-to-end jobs, each a function of
                   ``(spark, folder)`` that reads the tables from ``folder``.
* ``streaming`` -- the same metrics kept current over a stream of commits.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
