"""Column expressions for parsing dirty text, exact arithmetic, CSV handling and display labels."""
