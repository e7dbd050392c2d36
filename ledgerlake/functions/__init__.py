"""Column-level building blocks: text rules, parsers and money arithmetic."""
