"""Structured Streaming jobs.

Each takes a streaming DataFrame and a directory, and returns a `StreamJob`. The directory holds both the job's output
and its checkpoint, so a job restarted with the same directory resumes where it left off.
"""
