"""Structured Streaming jobs that update tables incrementally.

Each job takes a stream and a directory for its checkpoints and output tables, processes all available data,
and returns the current result. Rerunning with the same directory resumes from the checkpoint. Late data is
never dropped, so there are no watermarks and state is retained for every key.
"""
