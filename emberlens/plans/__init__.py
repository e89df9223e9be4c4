"""Named jobs.  Each public function takes (spark, data_dir) and returns a DataFrame,
reading the input tables from `data_dir`; the SQL constants beside them state the
same results in DuckDB's dialect and serve as independent checks."""
