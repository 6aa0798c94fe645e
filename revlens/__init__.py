"""Product-review analytics on Spark: ingest landed review, rating and product
lines, build one fact table, and compute rating, price, popularity, brand,
reviewer, seasonality and suspicious-reviewer reports as lazy DataFrames."""
