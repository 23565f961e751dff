"""Jobs that read the stored tables, run the operators and write results."""
