"""DataFrame -> DataFrame operators: roll-ups, ranking, statistics, alignment, graphs."""
