"""The landed-line stream and the restartable incremental jobs."""
