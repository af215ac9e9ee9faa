"""Output formats for exporting results."""
