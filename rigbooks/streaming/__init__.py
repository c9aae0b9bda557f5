"""Structured Streaming jobs that incrementally update output tables as input files arrive.

Each job processes all new files, stops, and returns its output table.
Rerunning it with the same ``out_dir`` resumes from its checkpoint, including after a crash.
"""
