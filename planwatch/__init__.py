"""planwatch: Spark reports over the execution log of a batch scheduler's load plans.

Open a run log with :func:`planwatch.sources.run_log.open_run_log` (raw
exports), :func:`~planwatch.sources.run_log.open_loaded_log` (tables written by
the loader, free of copies) or :func:`~planwatch.sources.run_log.log_from_repository`
(tables read under the scheduler repository's own names).  Then build reports
from :mod:`planwatch.plans` (status board, step report, digest, models) or
the finer operators in :mod:`planwatch.operators`.  :mod:`planwatch.jobs`
wraps each report as a job of ``(spark, source_folder)``, and
:mod:`planwatch.session` lists the session settings the jobs are designed for.
"""

__version__ = "0.1.0"
