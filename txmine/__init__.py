"""txmine: segment-wise basket mining and rating-based recommendation on Spark.

Everything is expressed as DataFrame transformations over whole tables: a
customer segment (six columns) is a grouping key, never a loop on the driver.
"""

__version__ = "0.1.0"
