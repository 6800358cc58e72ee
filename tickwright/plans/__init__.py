"""Jobs: operators composed over a warehouse folder of Parquet tables.

Every job takes ``(spark, root)`` plus keyword parameters with defaults and
returns a DataFrame.  Jobs that store tables write them under the cluster's
shared ``spark.checkpoint.dir`` as committed versions.
"""
