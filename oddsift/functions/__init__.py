"""Column expressions: they read nothing and start no job."""
