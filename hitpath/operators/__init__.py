"""DataFrame-to-DataFrame building blocks: hit unnesting, journeys, joins."""
