"""Data sources and sinks: CSV files, catalog tables, databases and exports."""
