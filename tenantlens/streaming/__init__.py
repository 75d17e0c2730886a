"""Tables updated incrementally as polls and report definitions arrive.

Rows may arrive days late and be duplicated, so no stream uses a watermark, and every update is
order-independent.
"""
