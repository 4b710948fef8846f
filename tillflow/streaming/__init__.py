"""Streaming jobs.

Every job has a `start_...` function that takes a session and a `JobConfig` and returns the running
`Job`. A companion function takes a session and `data_dir`, replays a recorded feed through the
same job and returns the job's stored output.
"""
