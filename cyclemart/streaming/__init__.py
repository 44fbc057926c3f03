"""Structured Streaming versions of the load jobs.

Record versions can arrive months late and must not be dropped, so no watermarks are used. Instead,
the batch jobs' merge logic applies each micro-batch to warehouse tables, which hold the state.
The merges are idempotent, so a replayed batch writes nothing.
"""
