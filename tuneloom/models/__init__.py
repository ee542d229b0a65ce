"""Genre, listener taste and skip prediction models. All are fitted and applied as Spark jobs."""
