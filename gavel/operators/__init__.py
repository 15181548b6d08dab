"""DataFrame operators: payment and lot sums, diff, layout, manifest, change feed, analytics, ordering."""
