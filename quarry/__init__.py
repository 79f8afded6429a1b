"""quarry: text, search, graph, spam-classification and ledger/price analytics on Spark.

Every operator is a function from DataFrames to DataFrames.  The heavy work is
declared with the DataFrame API so Catalyst can push filters into scans, prune
columns and pick join strategies; Python runs inside tasks only where the
built-in expressions cannot express the work (binary block decoding and the
per-shard SGD update).

Subpackages:

* ``quarry.functions`` -- column expressions shared by the operators
  (tokens, fields, adjacent pairs, co-occurring pairs).
* ``quarry.sources`` -- readers and writers for tables, text models,
  prediction files, CSV reports and the metrics log.
* ``quarry.operators`` -- the operators themselves, one module per domain.
* ``quarry.plans`` -- end-to-end jobs that read the input tables of a folder
  and compose operators; each takes ``(spark, tables_dir)``.
* ``quarry.streaming`` -- Structured Streaming versions of the ingest and
  counting jobs, exactly-once across restarts.
"""

__version__ = "0.1.0"
