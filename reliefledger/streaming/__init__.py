"""Structured Streaming jobs that keep warehouse tables up to date.

Feed rows can arrive arbitrarily late, so none of the jobs uses a watermark or drops late data.
The output tables do not depend on input order or micro-batch boundaries.
"""
