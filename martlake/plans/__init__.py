"""Runnable queries and jobs.

Each public function takes ``(spark, tables_dir)`` — the folder holding the
input tables as Parquet — plus optional parameters, and returns a DataFrame.
Daily reports take ``day``; when omitted, the newest collection day of the
app logs is used, the day a nightly run would process.
"""
