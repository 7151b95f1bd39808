"""Input and output: lossless CSV, Parquet tables, catalog tables, versioned
snapshots, typed records, search-document export and SQL over views."""
