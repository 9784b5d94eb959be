"""Structured Streaming jobs that keep the analysis tables current as rows arrive.

Every job checkpoints its progress, and every sink is idempotent per
micro-batch (the batch id is the written version), so a stop and restart at
any point neither loses nor double counts a row.
"""
