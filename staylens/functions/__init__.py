"""Column expressions: parsers, measures, labels, dates, text and geometry."""
