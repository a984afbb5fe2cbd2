"""Structured Streaming jobs. Each returns writers that are ready to start with any trigger.

No job sets a watermark by default, so results do not depend on arrival order or micro-batch
boundaries, and late data is never dropped.
"""
