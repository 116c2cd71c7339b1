"""Jobs: compositions of operators from the raw tables to each published result."""
