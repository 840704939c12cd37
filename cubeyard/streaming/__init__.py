"""Structured Streaming jobs that keep tables up to date as files arrive.

Rows can arrive months late and must not be dropped, so no watermarks are used. Each job stores its
checkpoint in its output directory and resumes from it when restarted with the same directory.
"""
