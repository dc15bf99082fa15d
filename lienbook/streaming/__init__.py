"""Structured Streaming jobs that update tables incrementally as monthly records arrive.

Servicers report late and send corrections years afterwards, so no job uses a watermark. Late-arriving records are
always processed, and results do not depend on arrival order.
"""
