"""Storage I/O for raw sources, warehouse tables, data exchange files and scratch space."""
