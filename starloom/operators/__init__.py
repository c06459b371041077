"""Generic DataFrame operators. All are independent of the event schema and handle heavily skewed keys."""
