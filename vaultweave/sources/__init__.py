"""Table layouts, the name-to-table catalog, and the writers."""
