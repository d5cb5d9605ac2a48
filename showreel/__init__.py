"""Ranked show-catalog reports, text token counts and task-run status events on PySpark.

Every operator is a function from DataFrame to DataFrame built from Spark's own
expressions, so one Catalyst plan covers a whole report and the same code runs
on a laptop or a cluster.  The subpackages are:

* ``functions`` -- column expressions: score parsing, tokenising, name quoting.
* ``operators`` -- DataFrame operators: top-k, ranking, conforming, token counts.
* ``sources``   -- readers and writers for CSV, JSON Lines and text feeds.
* ``plans``     -- the jobs and reports, each taking a folder of input tables.
* ``streaming`` -- the same jobs kept current while input keeps arriving.
"""

__version__ = "0.1.0"
