"""Data sources and sinks: forum tables, input feeds and versioned output folders."""
