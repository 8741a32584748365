"""Jobs that wire sources, operators, checks and storage together."""
