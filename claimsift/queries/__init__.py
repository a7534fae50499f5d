"""Every job and report, exposed as a function that takes a SparkSession and a data directory.

The directory contains the tables listed in ``claimsift.sources.catalog.TABLE_SCHEMAS`` and is never
modified. Jobs that modify tables run on a copy in a new directory under ``spark.checkpoint.dir``
and return the data written there. To run a job on your own tables, see ``claimsift.jobs``.
"""
