"""Models that predict labels for unreviewed frames."""
