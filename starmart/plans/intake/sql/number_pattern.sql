-- A decimal number with optional outer white space; the first group is the number.
'^[ \t-\r]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[ \t-\r]*$'
