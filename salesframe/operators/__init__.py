"""DataFrame -> DataFrame steps of the sales pipeline, composable with ``df.transform``."""
