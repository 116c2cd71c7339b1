"""DataFrame-to-DataFrame operators: cleaning, repair, roll-ups, trends and reports."""
