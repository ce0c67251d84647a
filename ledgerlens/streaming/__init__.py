"""Structured Streaming jobs that update tables incrementally as files arrive.

No stream uses a watermark. A transaction can be posted years late and must still be counted, so
state is never evicted; it holds one entry per month, account, customer or transaction ID.
"""
