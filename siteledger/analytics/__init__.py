"""Schedule history analytics for planners: progress, norms, fleet demand and pattern mining."""
