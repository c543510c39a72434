"""Structured Streaming jobs over incoming API pages and change log rows.

The source can publish versions years late, so no job uses a watermark and late data is never
dropped. Each job stores its checkpoint and output under one directory, and can be stopped and
restarted at any point. Replaying a micro-batch is idempotent.
"""
