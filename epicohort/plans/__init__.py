"""Jobs: the operators wired to table folders, and report runs that publish tables."""
