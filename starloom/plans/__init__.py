"""Warehouse jobs and reports, built from the operators.

Each subpackage has the same three kinds of module:

* domain modules, with DataFrame transformations and jobs that write to a ``Warehouse``;
* ``queries``, with one ``(spark, data_dir)`` entry point per query, for running it against a snapshot;
* ``sql``, with equivalent DuckDB SQL queries that the tests use as a reference.
"""
