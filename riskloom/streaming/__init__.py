"""Structured Streaming versions of the label, reporting, delivery and scoring jobs.

Every query keeps its progress and state in a checkpoint folder, so a
restarted query resumes without losing or double counting rows.  Sinks are
written per micro-batch under the batch id, which makes a replayed batch
overwrite its own output instead of adding to it.
"""
