"""DataFrame-to-DataFrame jobs: checks, previews, reports, change-feed merges, clusters, quantiles."""
