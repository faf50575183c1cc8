"""Column expressions: string keys, parsing of dirty text fields, vector products."""
