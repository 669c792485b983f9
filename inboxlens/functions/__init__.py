"""Column-level building blocks: time parsing, rates and label rules."""
