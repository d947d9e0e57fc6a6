"""Data sources and sinks: table directories, the workspace, delimited exports and databases."""
