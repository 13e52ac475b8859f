"""Metadata-driven warehouse loading on Spark.

Data Vault hub loads, type-2 mapping history merges, key/value JSON
flattening, and the validation, graph and reporting jobs around them, all
expressed as DataFrame and Spark SQL operations so that Catalyst plans them
and the work scales with the cluster.

Layout:

* ``functions``  column expressions: business keys, hashes, validity dates.
* ``operators``  DataFrame -> DataFrame building blocks (sessions, hubs,
  rules, routes, history, JSON, graph, relational, constraints).
* ``sources``    declared table layouts, the table catalog and the writers
  (hub append, history versions).
* ``plans``      end-to-end jobs and named queries over a warehouse export
  directory; each query takes ``(spark, base_dir)``.
* ``streaming``  Structured Streaming variants of the hub load and the
  JSON flattening, with checkpointed restart.
"""

__version__ = "0.1.0"
