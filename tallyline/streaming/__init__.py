"""Structured Streaming jobs that keep billing tables up to date as deliveries arrive.

No job sets a watermark. A correction may be backdated by months and must still be billed, so late
data is never dropped, and results do not depend on how the lines were ordered or batched.
"""
