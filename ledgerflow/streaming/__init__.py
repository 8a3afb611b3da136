"""Structured Streaming jobs: fraud detector, payment relay and per-user totals.

Every job takes its input stream, an output folder and a checkpoint folder.  Stream
position and state live in the checkpoint, and outputs are written per micro-batch
in a way that a replayed batch replaces, so a job stopped at any point resumes
without losing or repeating results.
"""
