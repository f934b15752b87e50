"""tillstream: a Spark-native real-time commerce warehouse.

Two raw topics -- the app behaviour log and the database change stream --
become dimension tables, detail facts and 10-second window summaries.  Every
job is a DataFrame plan (batch) with a Structured Streaming form where the
semantics call for one.

Layout:
  sources/    readers and writers for topics, tables and the summary store
  functions/  column expressions (business dates, tolerant casts, text)
  operators/  reusable DataFrame -> DataFrame operators
  plans/      the warehouse jobs built from the operators
  streaming/  streaming forms of the stateful jobs
  jobs.py     one (spark, source_dir) entry point per warehouse output
"""

__all__ = ["session", "jobs"]
