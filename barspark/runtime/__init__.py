"""Runtime utilities for operators and jobs: shared storage access and concurrent Spark jobs."""
