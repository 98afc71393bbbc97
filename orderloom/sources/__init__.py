"""Reading the order-database tables and writing repaired copies."""

from orderloom.sources.tables import Tables, conform_table, load_tables, read_table, table_path
from orderloom.sources.sinks import run_folder, write_observed, write_parquet

__all__ = ["Tables", "conform_table", "load_tables", "read_table", "table_path", "run_folder", "write_observed", "write_parquet"]
