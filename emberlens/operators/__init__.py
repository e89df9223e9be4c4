"""DataFrame-to-DataFrame operators of the study: cleaning, joins, impact measures,
summaries, revisions and graph grouping."""
