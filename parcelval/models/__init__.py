"""The two price models, both fitted on bounded-size statistics aggregated by Spark."""
