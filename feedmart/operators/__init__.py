"""DataFrame -> DataFrame building blocks: shaping, lookups and dense numbering."""
