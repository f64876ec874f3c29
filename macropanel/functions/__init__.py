"""Column functions: lenient parsers for spreadsheet cells and text helpers for stored pages."""
