"""Tables maintained incrementally with Structured Streaming.

Late data is never dropped, so no stream uses a watermark. Each module turns one micro-batch
into changes to a :class:`forumlake.Store`, and :mod:`forumlake.streaming.runner` commits them.
"""
