"""I/O for labelled sources, corpora, result tables and shared working directories."""
