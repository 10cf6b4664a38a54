"""Structured Streaming jobs with checkpointed progress and exactly-once output.

Each job reads a folder of arriving files, keeps its progress in a checkpoint folder and
can be stopped and restarted at any point: on restart it resumes from the last committed
micro-batch, and its outputs hold every input row exactly once.
"""
