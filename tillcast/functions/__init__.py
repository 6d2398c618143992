"""Column expressions. Nothing here reads, shuffles or runs a job."""
