"""Entity resolution for dimension members that appear under multiple spellings."""
