"""Sources and sinks: raw file listings, text lines, workbooks, landing and Parquet."""
