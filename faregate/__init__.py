"""faregate: fare collection for a metro network, as Spark DataFrame jobs.

The package prices trips against effective-dated fares, settles gate taps
and bulk API requests, and produces rider histories, revenue and ridership
reports, integrity checks, audit rows and an event feed.  Every job is a
function from DataFrames (or a table folder) to a DataFrame, planned by
Catalyst and run on the cluster.
"""

from faregate.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
