"""ticketscope: help-desk analytics on Spark.

SLA compliance, resolution times, satisfaction, account health, engineer
rankings, trends, root-cause reports and dashboard datasets over six support
tables, plus the jobs that generate, load, validate, clean, merge, archive and
stream those tables.  Everything is expressed with Spark DataFrames.
"""

__version__ = "0.1.0"
