"""DataFrame -> DataFrame steps of the summary and segmentation jobs."""
