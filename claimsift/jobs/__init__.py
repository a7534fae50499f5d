"""Job entry points for a scheduler. Each takes a SparkSession and its input and output paths.

Every public function in these modules is also a CLI command. Where a job takes ``now``, it is
the run timestamp and defaults to the current time.
"""
