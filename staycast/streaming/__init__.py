"""Incremental versions of the jobs, built on Structured Streaming.

Each function takes a streaming DataFrame and a workspace, processes the data that arrived since its last call, and
returns the output table. Progress is checkpointed in the workspace, so a restart neither loses nor duplicates rows.
"""
