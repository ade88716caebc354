"""Predefined analyses and job runs over the warehouse tables.

A plan is a function ``(spark, data_dir) -> DataFrame`` whose result has a flat schema. It applies operators or
jobs to the tables in ``sources.warehouse`` using the values in ``plans.settings``, and writes any output to a new
directory in the session's shared scratch space. Where the result can be expressed in SQL, a ``NAME_SQL`` constant
next to the plan holds a DuckDB reference query built on plain self-joins, and the tests compare the plan against it.
"""
