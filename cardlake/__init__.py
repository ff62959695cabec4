"""cardlake: a card-and-loan warehouse built on Spark DataFrames.

The package loads raw branch, customer, card-transaction and loan-application
records into a small star-schema warehouse, checks and quarantines bad input,
answers account inquiries, applies customer edits, and produces spending and
loan-approval reports.

Layout:

* ``functions``  column expressions (cleansing rules, day keys, identifiers)
* ``operators``  DataFrame -> DataFrame building blocks (loads, checks,
  reports, sketches, graph and model jobs)
* ``sources``    readers and writers (raw tables, JSON, CSV, JDBC, HTTP,
  warehouse tables)
* ``plans``      end-to-end jobs that read a folder of raw tables and return
  a result DataFrame
* ``streaming``  Structured Streaming versions of the load and upsert jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
