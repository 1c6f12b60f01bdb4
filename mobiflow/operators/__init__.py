"""DataFrame-to-DataFrame steps that the jobs are composed of."""
