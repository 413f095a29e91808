"""clusterloom: k-means (Lloyd's algorithm) over large tables of numeric vectors, on Spark.

The package is organised by role:

* ``functions`` -- Column expressions: vector arithmetic and text-token rules.
* ``sources``   -- readers of the raw tables (point files, seed files, run logs)
  and the text formats the service writes and reads back.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks: point cleaning,
  nearest-centroid assignment, cluster aggregates, seeding, pass history.
* ``plans``     -- the iterative fit engine and the batch jobs built on it.
* ``streaming`` -- Structured Streaming versions of the ingest and labelling jobs.
"""

from clusterloom.session import local_session, work_dir

__all__ = ["local_session", "work_dir"]
