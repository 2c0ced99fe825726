"""starloom: dimensional ETL on Spark DataFrames.

Read operational sources, reconcile overlapping copies, flatten them into
typed, keyed dimensions and facts, link facts to the newest dimension rows and
write the star schema, as composable DataFrame operations.
"""

__version__ = "0.1.0"
