"""Streaming jobs that update tables incrementally as files arrive in a landing folder.

Sources resend and backfill months later, so jobs use no watermark and never drop late data.
Running totals and other state, such as the records already seen, live in stored tables that each
micro-batch is merged into. No job uses Spark's state store, so none is tied to a partition count.
"""
