"""Transaction analytics on Spark.

Batch and streaming jobs over payment messages, account transactions, card files,
card holders and payment memos: JSON decoding and relaying, per-user totals,
small-then-large fraud alerts, AES card-number encryption and decryption, table
queries and word counts.  Every job is a chain of DataFrame transformations, so
Catalyst plans it and the same code runs on a laptop or on a large cluster.

Layout:

- ``sources``: table readers with declared schemas, card-file and stream readers,
  message-log (Kafka) source and sink options.
- ``functions``: ``Column`` builders (JSON codec, AES codec, card lines, tokens).
- ``operators``: ``DataFrame -> DataFrame`` operators per domain.
- ``streaming``: Structured Streaming jobs (fraud detector, relay, user totals).
- ``plans``: the named queries and end-to-end jobs, each a function of
  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
