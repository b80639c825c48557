"""Sources and sinks: export files, Parquet tables, published releases, the catalog and databases."""
