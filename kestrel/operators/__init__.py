"""Generic DataFrame-to-DataFrame operators, independent of any data set."""
