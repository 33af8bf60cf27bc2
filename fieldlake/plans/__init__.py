"""End-to-end jobs, grouped by purpose.

Each function that takes `(spark, data_dir)` runs one job on the landing zone in that directory and returns
its result. Jobs that persist data write to a new directory under `spark.checkpoint.dir`. To choose the
output location, use the companion function that takes a `Warehouse` or a directory.
"""
