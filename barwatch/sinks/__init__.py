"""Writers for files, SQL databases and the Parquet tables that jobs update in place."""
