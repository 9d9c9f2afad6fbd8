"""Structured Streaming jobs that incrementally update stored tables.

Late data is never dropped: results are independent of batch boundaries and arrival order. A job
restarted on the same store resumes from its checkpoint.
"""
