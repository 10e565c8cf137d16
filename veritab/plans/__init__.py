"""Jobs and reports over the financial-statement tables."""
