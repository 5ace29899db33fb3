"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the location, call the job in
``tripmart.plans`` or ``tripmart.streaming`` directly. Queries that can be expressed in SQL have an independent
DuckDB reference implementation in ``sql/<query>.sql``, which the tests compare with the Spark result.
"""
