"""harvestlake: crop-yield observations through bronze, silver and gold layers on Spark.

The package is a set of DataFrame -> DataFrame operators (``operators``), column
expressions (``functions``), layer readers and writers (``sources``), job plans
that read the raw tables and compose operators (``plans``) and Structured
Streaming jobs (``streaming``). Everything runs as built-in Spark expressions,
so the same code runs on a laptop or on a cluster.
"""

__version__ = "0.1.0"
