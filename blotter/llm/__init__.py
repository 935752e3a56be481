"""Operators that prepare text and vectors as training data: deduplication, quality scoring,
mixing, sharding, tokenising, private data and nearest neighbours."""
