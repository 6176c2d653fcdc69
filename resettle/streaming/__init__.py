"""Streaming jobs for the cutover, when rows keep arriving while the migration runs.

The jobs read new files from a table's directory, so files must be moved there by an atomic rename. No job
uses a watermark, because late data is always accepted. A job restarted with the same ``output_dir`` resumes
from its checkpoint.
"""
