"""Structured Streaming forms of the ingest and the monitors.

Sources: finished Alpha files landing in a folder (``files``) and the Beta
feed read through its sequence cursor (``beta_feed``).  Jobs checkpoint to the
shared checkpoint folder, write idempotently per micro-batch, and resume after
a stop or failure without losing or repeating pings.
"""
