"""Streaming jobs that update tables incrementally as files arrive in the archive.

Rows may be late, duplicated or out of order, and all must be processed, so no job sets a watermark.
A job restarted with the same `out_dir` resumes from its checkpoint. By default it processes the
available data and returns the current result; set `pace` to keep polling the archive instead.
"""
