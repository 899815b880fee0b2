"""End-to-end batch jobs. Each takes DataFrames and an output directory, and is safe to rerun."""
