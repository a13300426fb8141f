"""circulo: circulation analytics for a lending library, built on Spark.

The package turns the library's five stored tables (members, catalogue,
loans, overdue fines, repayments) and its incoming batches (membership
applications, member change requests, return scans, acquisitions) into
reports, data-quality audits, batch maintenance jobs, streaming return
processing and verifiable snapshots.  Every job is a Spark DataFrame plan,
so the same code runs on a laptop and on a cluster.

Layout:
  sources    declared schemas, table readers, output folders, snapshots
  functions  column expressions shared by the jobs (folding, lengths, dates,
             fees, hashing, digests)
  operators  DataFrame-to-DataFrame building blocks
  plans      runnable jobs of (spark, data_dir) and their SQL registrations
  streaming  Structured Streaming forms of the return jobs
"""

__version__ = "0.1.0"
