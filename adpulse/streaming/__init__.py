"""Structured Streaming versions of the log reports.

Log files are picked up as they land in a folder. Progress and operator
state live in a checkpoint folder, so a stopped or failed query resumes
where it left off. Results are written idempotently per micro-batch:
aggregate reports (bounded by days, areas and terminal types) are rewritten
whole from the complete state, and appended rows are written under their
batch id, so a replayed batch replaces its own output instead of adding to
it.
"""
