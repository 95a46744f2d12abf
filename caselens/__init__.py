"""caselens: Spark jobs for collections of court judgments.

The package turns search listings, stored judgment pages and plain-text
judgment corpora into typed case tables and reports.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so that
Catalyst can prune columns, push filters into the scan and fuse the rule
projections into whole-stage code.  Only HTML parsing runs in Python, as an
Arrow UDF.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
