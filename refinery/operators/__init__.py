"""Generic DataFrame operators: deduplication, profiling, joins and aggregates,
identity resolution, change history and a text classifier."""
