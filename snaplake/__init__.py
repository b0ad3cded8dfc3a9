"""snaplake: turn dated, multi-part snapshots of zipped JSON-lines records into flat, typed tables on Spark.

Subpackages:
  functions  - column expressions (Unicode trimming, lenient casts and dates, JSON typing)
  sources    - manifests, downloads, zip archives, raw-zone listings, JSON-lines readers
  operators  - DataFrame -> DataFrame steps (typed parse, projection, flattening, exploding)
  sinks      - Parquet, CSV and raw-zone writers
  plans      - end-to-end jobs and the analyses built on the ingested tables
  streaming  - Structured Streaming versions of the line ingestion
"""

__version__ = "0.1.0"
