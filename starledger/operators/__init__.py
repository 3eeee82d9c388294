"""Generic DataFrame operators, parameterised by column name to work with any star schema."""
