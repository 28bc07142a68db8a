"""Structured Streaming forms of the loads.

Each stream keeps its progress in a checkpoint and writes idempotently per
micro-batch, so a stop and restart at any point neither loses nor repeats
work.
"""
