"""cinerank: rating analytics on Spark DataFrames.

Genre leaderboards of the most active raters, item-to-item cosine similarity,
item-based and factor-model recommendations, and the ingest jobs that turn raw
rating and catalogue exports into typed tables.  Every operator is a lazy
DataFrame-to-DataFrame function; nothing is collected to the driver.
"""
