"""DataFrame-to-DataFrame operators: cleaning, profiling, group statistics,
splits, record changes, encoding, training and evaluation."""
