"""Named jobs over a folder of source tables: each takes (spark, root) and
returns the job's result as a DataFrame, writing whatever the job stores."""
