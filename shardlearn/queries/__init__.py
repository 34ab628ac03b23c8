"""Ready-made runs of every job, each a function of a session and a folder of Parquet tables."""
