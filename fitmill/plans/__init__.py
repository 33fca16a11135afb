"""Jobs and predefined queries.

A *job* takes DataFrames and an output directory. A *query* takes ``(spark, sf_dir)``, where
``sf_dir`` contains the tables in ``fitmill.sources.tables``, and returns a DataFrame; any files
it writes go to a scratch directory. The ``sql`` modules provide equivalent queries in plain SQL.
"""
