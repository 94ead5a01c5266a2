"""Data sources and sinks: input files, feeds, tables and exports."""
