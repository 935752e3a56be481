"""blotter: a PySpark library that turns raw police incident reports into a star-schema
warehouse, checks it, and runs volatility, seasonality, weapon-risk and demographic reports on it.

Layout:
  sources/    reading raw deliveries with a declared schema, landing them in a raw history
  functions/  column expressions (date parsing, code normalisation, flags)
  operators/  generic DataFrame operators (dominant value, surrogate keys, lookups, statistics)
  plans/      the incident warehouse: dimensions, fact, loads, checks and analyses
  sinks/      table writes: full refresh, batch-idempotent appends, clustered and exported copies
  streaming/  Structured Streaming versions of the raw ingest, fact load and monthly counts
  jobs        one function per named job, taking (spark, source_dir)
"""
