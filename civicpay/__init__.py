"""civicpay: analytics over city employee rosters and expense reimbursements, on Spark.

The library turns two raw feeds (a roster published as CSV downloads and
reimbursements published as paged JSON) into staged tables and computes
reports over them.  Every report is a lazy ``DataFrame`` built from Spark's
own functions, so Catalyst prunes columns, pushes filters into the Parquet
scans and plans the shuffles.

Packages:

* ``civicpay.functions`` -- column expressions: money and date parsing, text folding.
* ``civicpay.operators`` -- reusable relational building blocks (null-safe joins,
  margins, top-k, skew-safe running sums, connected components, ...).
* ``civicpay.sources``   -- feed parsing, staging sinks and loaders.
* ``civicpay.plans``     -- the reports and checks, and the whole refresh job.
* ``civicpay.streaming`` -- the incremental versions of the reports.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
