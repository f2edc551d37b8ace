"""terrastat: spatial statistics and spatial econometrics as Spark DataFrame jobs.

Listings (points) are checked, cleaned and joined to zones, parishes and grids;
neighbour graphs are built as edge tables; spatial autocorrelation, spatial
regressions, local regressions and spatially blocked cross-validation run on
those tables.  Every operator takes and returns DataFrames, so the work is
planned by Catalyst and spread over the cluster.
"""

__all__ = ["session"]
