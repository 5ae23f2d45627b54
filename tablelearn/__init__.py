"""Jobs that fit and judge models on tables, expressed as Spark DataFrame plans.

Layout:
  sources/    reading tables, CSV round trips
  functions/  column-expression helpers (hash-based uniforms, normal draws, p-values)
  operators/  reusable operators (profile, clean, features, sampling, linear, ...)
  plans/      end-to-end jobs over named tables, one function per query
  streaming/  Structured Streaming intake and counting jobs
"""

__version__ = "0.1.0"
