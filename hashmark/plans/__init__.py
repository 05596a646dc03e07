"""Named jobs, each a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is read-only and holds the landed feeds and a warehouse snapshot. Jobs that modify
tables use a scratch copy, so they act as dry runs. To modify a live warehouse, use
``hashmark.run_load``. Jobs that write files persist them when given an output ``folder``.
"""
