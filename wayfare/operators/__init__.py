"""DataFrame-to-DataFrame operators over points, steps, intervals and segments."""
