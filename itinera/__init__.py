"""itinera: travel-record analytics as composable Spark DataFrame functions.

Every operator takes DataFrames and returns a lazy DataFrame built from Spark's
built-in expressions, so Catalyst plans it and the same code runs on a laptop or
a cluster. Readers, writers and jobs are the only places that trigger actions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
