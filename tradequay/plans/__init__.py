"""Warehouse jobs, organized by business area.

Each job has three parts, defined together in its module:

* a ``build_*`` function that transforms DataFrames into a DataFrame and performs no table I/O;
* a job constant (see ``jobs``) that declares the table name, storage strategy and inputs;
* an entry point taking ``(spark, source_dir)`` that runs the job standalone and returns the result.

A ``.sql`` file next to a module is an independent plain SQL implementation of the same result (see ``statements``).
"""
