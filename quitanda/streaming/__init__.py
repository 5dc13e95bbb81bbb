"""Structured Streaming jobs that incrementally update stored results as rows arrive.

Each job processes all available files and then returns its stored result. When rerun with the same
``out_dir``, it resumes from its checkpoint, so it can be scheduled at any frequency.
If ``poll_seconds`` is set, it runs continuously instead.

Reviews and order items arrive weeks late and must still be counted, so there is no watermark. State is stored in
tables rather than in executor memory, and each micro-batch accesses only the partitions it needs.
"""
