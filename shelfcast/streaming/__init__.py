"""Streaming jobs.

Records may arrive arbitrarily late, so a watermark could never evict state. The jobs are therefore
stateless: each micro-batch appends its changes to stored tables without rewriting existing data.
Every step is idempotent, which gives exactly-once results when restarting from a checkpoint.
"""
