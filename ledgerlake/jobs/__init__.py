"""Jobs: each takes a Spark session and a folder of input tables and returns a DataFrame."""
