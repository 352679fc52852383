"""Brokerage analytics on Apache Spark.

``homeledger.sources`` reads and writes the tables, ``homeledger.plans`` holds the
jobs (reports, integrity checks, loading, changes, request workflows, estimates,
models), ``homeledger.streaming`` the streaming jobs, and ``homeledger.operators``
and ``homeledger.functions`` the building blocks they share.
"""
