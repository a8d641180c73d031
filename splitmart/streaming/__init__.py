"""Streaming tables that are updated incrementally as files arrive.

There is no watermark, so late rows are never dropped. Job state is kept in the output table
rather than in executor memory. Every write carries its batch id, which makes replays idempotent.
"""
