"""Sources and sinks: landed tables, CSV files, the catalog and JDBC."""
