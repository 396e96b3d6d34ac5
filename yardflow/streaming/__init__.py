"""Streaming jobs that update stored tables as files arrive.

Lifts and orders can arrive weeks late and no row may be dropped for lateness, so these streams set no
watermark. Their results are independent of arrival order, micro-batch boundaries and restarts.
"""
