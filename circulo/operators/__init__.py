"""DataFrame-to-DataFrame building blocks of the library's jobs."""
