"""Column expressions that the operators share. Nothing here reads data or starts a job."""
