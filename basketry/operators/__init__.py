"""DataFrame -> DataFrame building blocks of the order jobs."""
