"""I/O for rating files, input tables, scratch folders and versioned tables."""
