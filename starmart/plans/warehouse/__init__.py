"""Build, extend, correct and audit the star schema warehouse."""
