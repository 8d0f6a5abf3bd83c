"""Jobs: each function reads the catalogue's tables from a folder and returns a DataFrame.

Functions take ``(spark, root)``, where ``root`` holds one Parquet dataset per table. Jobs
that publish files write them under a fresh folder beneath ``spark.checkpoint.dir``.
"""
