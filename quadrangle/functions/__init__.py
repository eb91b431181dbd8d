"""Column expressions shared by the jobs, using only built-in Spark functions.

Functions ending in ``_sql`` return a SQL string instead of a Column. They are used in view definitions
and in the large expressions generated from table specs.
"""
