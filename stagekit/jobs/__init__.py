"""Ready-to-run staging jobs over a folder of the preference tables.

Each job takes a Spark session and the folder holding ``<table>.parquet`` files, reads the tables
it needs, and returns a DataFrame. Jobs that stage data write new table versions below the shared
folder named by ``spark.checkpoint.dir`` and return the published rows.
"""
