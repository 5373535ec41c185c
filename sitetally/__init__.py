"""sitetally: web-usage and tool-activity analytics on Spark DataFrames.

The package turns raw access and login logs, tool sessions and job records
into clean request, login, session and launch tables, removes bot traffic,
enriches visitors with host, domain, country and profile details, and
publishes monthly usage reports over six reporting windows.

Layout:
  sources/    reading the raw tables, log deliveries and the write store
  functions/  Column-level helpers (line parsing, host rules, networks)
  operators/  DataFrame -> DataFrame building blocks
  plans/      end-to-end jobs and one function per named report
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
