"""End-to-end batch jobs that read input directories, apply the operators, validate the result and write it."""
