"""Building blocks that keep joins, rankings and graph searches distributed when keys are skewed."""
