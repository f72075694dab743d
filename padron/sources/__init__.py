"""Sources and sinks: line tables, snapshots, CSV files, landing, catalog tables, JDBC."""
