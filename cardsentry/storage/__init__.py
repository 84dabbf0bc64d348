"""Storage layer: the Parquet warehouse and the scratch space shared by the cluster."""
