"""Ready-to-run jobs: each takes (spark, data_dir) and returns its result DataFrame.

Jobs that publish files write them to a fresh folder below the shared folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""
