"""Payroll jobs, with one package per subject area.

Each package's modules operate on DataFrames. Its `queries` module defines the entry points, which take a
SparkSession and a data folder, and its `steps` module exposes individual operators the same way. Queries that
write output also accept a `target`, which defaults to a scratch folder.
"""
