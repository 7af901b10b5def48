"""tidemark: product-event and order analytics as Spark jobs.

The package turns raw shop events, gateway posts, order dumps, database change
records, payments, rule tables and delivery logs into validated, deduplicated,
partitioned tables and the metrics built on them.  Every job is a function from
DataFrames to DataFrames (``tidemark.plans``), built from column expressions
(``tidemark.functions``), reusable operators (``tidemark.operators``), readers
and writers (``tidemark.sources``) and Structured Streaming jobs
(``tidemark.streaming``).
"""

from tidemark.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
