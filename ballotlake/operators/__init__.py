"""DataFrame -> DataFrame building blocks of the election jobs."""
