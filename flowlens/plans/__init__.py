"""End-to-end jobs over a folder of log tables.

Each job takes a Spark session and the folder holding the ``<name>.parquet``
tables and returns its result DataFrame. Jobs only declare the plan; Catalyst
prunes columns and pushes filters into the scans.
"""
