"""DataFrame-to-DataFrame building blocks of the graph jobs."""
