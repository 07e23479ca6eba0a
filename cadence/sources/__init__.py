"""Reading tables through Spark data sources, flattening nested records, ORC snapshots."""
