"""paddock: race-result analytics on Spark.

Turns landed calendars and race classifications into a typed results table,
computes each driver's and team's recent form with windows that only look at
earlier races, trains a class-weighted boosted-tree winner classifier on a
chronological split, and ranks the likeliest winners of any number of races
in one job.  Everything runs as Spark DataFrame / SQL / MLlib work.
"""

__all__ = ["schemas"]
