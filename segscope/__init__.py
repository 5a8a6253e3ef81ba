"""segscope: audience-interest analytics as Spark DataFrame operators.

The package turns a monthly table of interest measures per client (composition,
index, ranking, percentile) plus its interest dimension, customer lists and raw
interaction events into cleansing checks, coverage statistics, segment reports,
index/leader trends and streaming reach.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own expressions.

Layout:

* ``segscope.functions``  column expressions (dating, rounding, ratios, labels)
* ``segscope.sources``    declared schemas, readers, the report store
* ``segscope.operators``  the analyses, grouped by stage
* ``segscope.plans``      named analyses over stored tables and the writing jobs
* ``segscope.streaming``  Structured Streaming ingest and incremental reach
"""

__version__ = "0.1.0"
