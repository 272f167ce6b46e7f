"""Sources and sinks: Parquet and text directories, catalog tables, databases and workbooks."""
