"""Demand planning on Spark.

Weekly order history per fulfilment center and meal is cleaned, profiled and
turned into features; forecasts are trained and evaluated with MLlib, adjusted
for holidays and weather, converted into inventory plans with costs and carbon
footprints, and checked against user alert rules in batch or as a stream.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune, push down and fuse the whole job.
"""

SERIES_KEYS = ("center_id", "meal_id")
