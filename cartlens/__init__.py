"""cartlens: online-shop behaviour analytics on Spark.

The package turns a log of shop events (product views, cart additions and
purchases inside user sessions) into cleaned Parquet datasets and marketing
reports.  Every operator is a plain function from DataFrame to DataFrame built
from Spark's own expressions, so Catalyst plans, prunes and distributes it.

Layout:

* ``cartlens.schema``     - the event schema and its constants
* ``cartlens.sources``    - scans of raw CSV lines, prepared datasets and sinks
* ``cartlens.functions``  - column helpers (time parts, rounding, formatting)
* ``cartlens.operators``  - the analytical operators (reports, sessions, ...)
* ``cartlens.plans``      - multi-step jobs that read tables and write results
* ``cartlens.streaming``  - Structured Streaming versions of the live jobs
"""

__version__ = "0.1.0"
