"""crashlens: road-collision analytics on Apache Spark.

Jobs live in crashlens.plans (each takes a SparkSession and the folder of
input tables and returns a DataFrame), are listed by name in
crashlens.jobs.JOBS, and run from the command line with
``python -m crashlens``.  The DataFrame operators they are built from are in
crashlens.operators, column expressions in crashlens.functions, readers in
crashlens.sources and the streaming pipeline in crashlens.streaming.
"""

__version__ = "0.1.0"
