"""I/O for warehouse tables, export directories, CSV files and external lookups."""
