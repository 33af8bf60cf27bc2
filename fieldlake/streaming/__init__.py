"""Structured Streaming jobs that update tables incrementally as files arrive.

Exports repeat submissions months apart and may arrive out of order, so none of these jobs uses a
watermark and late data is never dropped. Each job has one function that starts it on caller-supplied streams,
and one taking `(spark, data_dir)` that processes all available landing data and returns the resulting table.
"""
