"""DataFrame-in, DataFrame-out operators over raw and clean rides."""
