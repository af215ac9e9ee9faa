"""Table schemas, readers for landed input, and the store that the jobs write to."""
