"""Racing analytics built on the cleaned tables: times, results, laps and teams."""
