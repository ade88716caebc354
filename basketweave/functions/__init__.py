"""Column expressions for item arrays, line formats, weightings and UTC date arithmetic."""
