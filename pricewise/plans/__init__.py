"""Jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet table per name (``transfers``,
``transfer_lines``, ``transfer_updates``, ``scored_transfers``,
``model_fits``). Jobs that write put their files in a fresh folder under the
session's checkpoint directory and return the result as a DataFrame.

Where a job's result can be stated in SQL, a file ``<job>.sql`` beside these
modules holds that statement over views of the same names; the tests run it
in DuckDB and compare.
"""
