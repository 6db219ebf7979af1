"""quayside: batch and streaming analytics for a function platform's operational data.

The package turns the raw tables of a serverless platform -- its message log, search-index
catalog, resource catalog, workloads, access and policy data, keyed-store command log and
handler invocations -- into Spark DataFrames that answer operational questions: what a log
consumer returns, which indices are due for deletion, what a migration would build, who can
do what, and what state a change log leaves behind.

Layout:

* ``sources``   -- readers for the input tables and writers for snapshots, outboxes and logs.
* ``functions`` -- column expressions (dates in names, base64, glob patterns, parameters, JSON).
* ``operators`` -- ``DataFrame -> DataFrame`` transforms, one module per domain.
* ``plans``     -- named jobs: ``job(spark, root) -> DataFrame`` over whole tables.
* ``streaming`` -- Structured Streaming versions of the log, policy and keyed-state jobs.
"""

__version__ = "0.1.0"
