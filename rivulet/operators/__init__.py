"""DataFrame -> DataFrame operators: cleaning, aggregation, joins, graphs and message handling."""
