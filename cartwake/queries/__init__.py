"""Built-in queries over a directory of input tables.

Each query is a function `(spark, data_dir, **options)` that returns a DataFrame. The options are passed to
`shop.ShopContext`: `run_date`, `rules` and `output_dir`. Each module has a companion `<module>_sql` with DuckDB
reference SQL for the default options. The SQL is not designed to scale; the tests compare the two implementations.
"""
