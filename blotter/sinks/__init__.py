"""Table writes for the warehouse."""
