"""coursegrid: Spark jobs over the data of an online course platform.

The platform keeps six tables (users, channels, courses, enrolments, messages,
sessions) and receives five raw logs (access_log, auth_requests, course_forms,
enrol_requests, chat_events).  Every job here is a DataFrame or Structured
Streaming program over whole tables: the per-request procedures of the
platform become joins, aggregations and windows over tables of requests.

Layout:
  sources/    fixed schemas, strict readers and writers
  functions/  column expressions (name folding, tokens, payloads, time)
  operators/  DataFrame -> DataFrame building blocks
  plans/      runnable jobs: (spark, tables_path, ...) -> DataFrame
  streaming/  Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
