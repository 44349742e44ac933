"""Column expressions for typed images, JSON strings, record identifiers and UTC timestamps."""
