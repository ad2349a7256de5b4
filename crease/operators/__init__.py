"""DataFrame operators: transforms, gates, joins, keys, upserts and dimensions."""
