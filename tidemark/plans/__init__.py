"""Compositions of operators: the Silver and Gold jobs, page bundles, table jobs."""
