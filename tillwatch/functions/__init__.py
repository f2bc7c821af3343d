"""Column expressions composed from built-in Spark functions. None of them triggers a job."""
