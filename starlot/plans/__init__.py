"""Jobs that load the warehouse.

Each module has steps, which take a ``Warehouse`` and DataFrames from any source, and ready-made jobs, which take a
session and a data folder. Given an ``output_dir``, a job carries on with the warehouse there.
"""
