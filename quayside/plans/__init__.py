"""The run lifecycle and the end-to-end jobs that read a folder of input tables.

Every job function here takes ``(spark, folder)``: it reads the tables it
needs from ``<folder>/<table>.parquet``, does its work as Spark jobs and
returns the result as a DataFrame. Jobs that load or publish create a fresh
run under the shared folder named by ``spark.checkpoint.dir``.
"""
