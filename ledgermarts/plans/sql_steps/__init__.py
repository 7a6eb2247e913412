"""Default chained SQL steps: each file is one step, named by the file, run in name order."""
