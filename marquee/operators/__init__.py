"""DataFrame operators: cleaning, links, metrics, summaries, the store merge and reports."""
