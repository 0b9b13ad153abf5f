"""Sources and sinks: catalog tables, delimited files, manifests and JDBC reads."""
