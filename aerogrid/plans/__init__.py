"""End-to-end batch jobs. Each takes inputs and target paths, writes its output, and reports results."""
