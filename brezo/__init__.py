"""brezo: Spark jobs for booking lakes, collision streams, street traffic,
network intrusion records and Spanish text corpora.

Every job is a plain function over DataFrames.  ``brezo.plans`` binds the
jobs to a folder of Parquet tables; each plan takes ``(spark, data_dir)`` and
returns a DataFrame without collecting it.
"""

__version__ = "0.1.0"
