"""DataFrame-in, DataFrame-out operators grouped by business area."""
