"""DataFrame-to-DataFrame operators for repricing, summarising and reporting."""
