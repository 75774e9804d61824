"""Readers and writers: declared-schema table loading, line files, LibSVM,
prediction lines, CSV submissions and JSON region files."""
