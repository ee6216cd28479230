"""DataFrame-in, DataFrame-out operators of the mining and recommendation jobs."""
