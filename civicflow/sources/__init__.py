"""Table access, file sources and sinks, catalog tables, workbooks and JDBC."""
