"""stocksmith: inventory and supply-chain analytics on Apache Spark.

The library reads five inventory tables (suppliers, products, reorders,
shipments, stock_entries) plus batches of write commands, and expresses the
dashboard figures, reports, lookups, history views, data-quality checks and
the three write workflows (add products, place reorders, receive reorders) as
DataFrame plans that Catalyst optimizes and Spark runs in parallel.

Layout:
  functions/  column expressions shared by every operator (collation, dates, money)
  sources/    table schemas, readers, the relational-database connector and the
              versioned table store that batch jobs write to
  operators/  DataFrame -> DataFrame building blocks
  plans/      runnable jobs: read a table folder, run operators, write results
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
