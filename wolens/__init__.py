"""wolens: data-quality profiling, cleaning, scoring and summaries for maintenance work orders on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark's built-in
column expressions, so Catalyst can prune columns, push filters to the scan and keep the
work inside whole-stage code generation. Jobs that read whole tables live in
:mod:`wolens.plans`, streaming jobs in :mod:`wolens.streaming`.
"""

__version__ = "0.1.0"
