"""DataFrame-in, DataFrame-out operators of the listings and leads flows."""
