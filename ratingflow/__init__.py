"""ratingflow: product-rating, film, post-stream, message and model jobs on Spark.

Every job is a plain function from DataFrames (or a data folder) to a DataFrame,
built from Spark SQL expressions so Catalyst can prune, push down and pipeline it.
"""

__version__ = "0.1.0"
