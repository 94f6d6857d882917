"""Reading the raw extract, exporting and reading back warehouse tables, and SQL views."""
