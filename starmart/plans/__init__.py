"""Load plans: multi-step jobs that write to a warehouse.

Most modules have two layers. Reusable functions operate on DataFrames and a write transaction.
Entry points take `(spark, data_dir, target=None)`, run the job on the tables in `data_dir` and
return the written data. `target` is the warehouse folder; a new one is created if it is omitted.
"""
