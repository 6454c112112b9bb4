"""Streaming jobs that process new files incrementally.

Each call processes the data that arrived since the previous run and returns, so no cluster sits
idle between runs. Late data is never dropped. A job's state folder and its output table must stay
in sync: keep both or reset both.
"""
