"""Sources and sinks: source tables, the table store, the run log and CSV files."""
