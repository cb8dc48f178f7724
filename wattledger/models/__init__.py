"""Statistical models of the declarations, fitted and applied with Spark aggregates and joins."""
