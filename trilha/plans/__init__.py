"""The literacy preset and the jobs and queries built from the operators."""
