"""Fuel-economy analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` generic DataFrame operations, and
``analysis`` the vehicle rating analyses. ``sources`` reads and writes data, ``plans`` and
``streaming`` contain the batch and streaming jobs that persist outputs, and ``queries`` runs any
of them on a directory of rating tables.
"""
