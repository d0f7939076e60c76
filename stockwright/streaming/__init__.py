"""Structured Streaming jobs that incrementally update a state table as source files arrive.

Each job takes an `output` folder and a `Pace`, runs until the stream ends, and returns its result.
When restarted on the same folder, on the same day or a later one, it resumes from its checkpoint. The
`read_*` functions return the current result from that folder alone, even while the stream is running.
"""
